"""End-to-end jobs: the nightly summary build, the daily refresh, the holder
and issuer reports, and entry points that run a job over a folder of tables."""
