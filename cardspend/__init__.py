"""Card-transaction spending analytics on Spark.

Turns bulk history, archived raw lines and a live message topic into the
per-holder and issuer-wide spending summaries, series, category breakdowns
and reports that a card holder page and a card issuer page show.

Layout:

* ``functions``  column expressions (validation, cents, calendar labels, bands)
* ``sources``    readers and writers: history, archive lines, topic, summary store
* ``operators``  DataFrame -> DataFrame building blocks (summaries, live spend,
  series, categories, issuer views, data-quality checks)
* ``plans``      end-to-end jobs (nightly build, daily refresh, reports) and the
  table-folder entry points
* ``streaming``  Structured Streaming jobs over the live topic
"""

__version__ = "0.1.0"
