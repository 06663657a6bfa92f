"""Reports agree with the jobs they are built from, over the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from cardspend.plans import from_tables


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def pages(spark, root):
    return {r["name"]: r for r in from_tables.holder_report_all(spark, root).collect()}


def test_pages_flatten_to_the_series(spark, root, pages):
    for job, field, period in ((from_tables.daily_series, "daily", "date"),
                               (from_tables.monthly_series, "monthly", "month"),
                               (from_tables.weekday_series, "weekday", "date")):
        expected = sorted((r["name"], r[period], r["total"]) for r in job(spark, root).collect())
        flat = sorted((n, p[period], p["total"]) for n, page in pages.items() for p in page[field])
        assert flat == expected, field


def test_pages_hold_budget_status_and_top_categories(spark, root, pages):
    status = {r["name"]: tuple(r)[1:] for r in from_tables.budget_status(spark, root).collect()}
    assert {n: (p["sum_today"], p["sum_this_month"], p["status"]) for n, p in pages.items()} == status
    peers = {(r["name"], r["trans_type"]): (r["rank"], r["total_transaction"], r["peer_average"])
             for r in from_tables.top_categories_vs_peers(spark, root).collect()}
    flat = {(n, c["trans_type"]): (c["rank"], c["total_transaction"], c["peer_average"])
            for n, p in pages.items() for c in p["categories"]}
    assert flat == peers
    shares = {(r["name"], r["trans_type"]): r["share"] for r in from_tables.category_share(spark, root).collect()}
    for n, p in pages.items():
        for c in p["categories"]:
            assert c["share"] == pytest.approx(shares[(n, c["trans_type"])])
        assert [c["rank"] for c in p["categories"]] == list(range(1, len(p["categories"]) + 1))


def test_requests_equal_pages_of_known_holders(spark, root, pages):
    for r in from_tables.holder_report(spark, root).collect():
        if r["name"] in pages:
            assert {k: v for k, v in r.asDict().items() if k != "request_id"} == pages[r["name"]].asDict()
        else:
            assert (r["sum_today"], r["status"], r["categories"]) == (0.0, "well_under", [])


def test_issuer_report_matches_its_parts(spark, root):
    row = from_tables.issuer_report(spark, root).first()
    totals = sorted((r["month"], r["total_transaction"]) for r in from_tables.monthly_total_series(spark, root).collect())
    assert [(p["month"], p["total"]) for p in row["monthly_totals"]] == totals
    averages = sorted((r["month"], r["average_per_user"])
                      for r in from_tables.monthly_average_per_user(spark, root).collect())
    assert [(p["month"], p["average"]) for p in row["monthly_averages"]] == averages
    series = from_tables.percentile_series(spark, root).where(F.col("quarter") < "2016-Q3").collect()
    assert len(row["percentiles"]) == len(series) > 0


def test_percentile_error_bound(spark, root):
    """Approximate values satisfy the rank bound on the exact amounts."""
    from cardspend.plans.inputs import load_history
    history = load_history(spark, root)
    approx = {(r["category"], r["quarter"]): r for r in from_tables.quarterly_category_percentile(spark, root).collect()}
    amounts = {}
    for r in history.select("trans_type", "quarter", F.col("amount").cast("double").alias("a")).collect():
        amounts.setdefault((r["trans_type"], r["quarter"]), []).append(r["a"])
    for key, values in amounts.items():
        n = len(values)
        row = approx[key]
        for p, col in ((0.25, "twenty_fifth"), (0.5, "fiftieth"), (0.75, "seventy_fifth"), (0.9, "ninetieth")):
            v = row[col]
            assert sum(x <= v for x in values) >= (p - 0.01) * n
            assert sum(x >= v for x in values) >= (1 - p - 0.01) * n


def test_rank_error_on_a_group_much_larger_than_the_accuracy(spark):
    from cardspend.operators import summaries as A
    n = 300_000
    # made-up amounts: a skewed spread of cents in one category and quarter
    amounts = spark.range(n).select(
        F.lit("grocery").alias("trans_type"), F.lit("2016-Q2").alias("quarter"),
        (F.pmod(F.col("id") * 7919, F.lit(100_003)) / 100 + F.when(F.col("id") % 10 == 0, 500).otherwise(0))
        .cast("decimal(18,2)").alias("amount"))
    row = A.quarterly_category_percentile(amounts).first()
    for p, col in ((0.25, "twenty_fifth"), (0.5, "fiftieth"), (0.75, "seventy_fifth"), (0.9, "ninetieth")):
        v = row[col]
        counts = amounts.agg(F.sum(F.when(F.col("amount") <= v, 1).otherwise(0)).alias("le"),
                             F.sum(F.when(F.col("amount") >= v, 1).otherwise(0)).alias("ge")).first()
        assert counts["le"] >= (p - 0.01) * n and counts["ge"] >= (1 - p - 0.01) * n


def test_reports_from_stored_summaries_equal_those_from_history(spark, root, pages, tmp_folder):
    from_tables.build_summaries(spark, root, out=tmp_folder)
    stored = {r["name"]: r for r in from_tables.holder_report_all(spark, root, summaries=tmp_folder).collect()}
    assert stored == pages
    asked = sorted(from_tables.holder_report(spark, root, summaries=tmp_folder).collect())
    assert asked == sorted(from_tables.holder_report(spark, root).collect())
    issuer = from_tables.issuer_report(spark, root, summaries=tmp_folder).first()
    assert issuer["monthly_totals"] == from_tables.issuer_report(spark, root).first()["monthly_totals"]
    with pytest.raises(ValueError, match="cutoff"):
        from_tables.holder_report_all(spark, root, as_of=from_tables.AS_OF.replace(day=10), summaries=tmp_folder)
