"""Parsing of single-quoted and JSON records, validation and cent rounding."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardspend.functions import cents, iso_weekday, quarter_label, weekday_name
from cardspend.functions.amounts import fits_cents
from cardspend.functions.calendar import utc_date, utc_hyphen_time
from cardspend.functions.validity import parsed_date
from cardspend.operators import enrich as E
from cardspend.operators.series import monthly_points
from cardspend.schema import WIRE
from cardspend.sources.history import parse_lines, read_archive_range
from cardspend.sources.messages import parse_messages

# made-up records for the tests
GOOD = "{'date': '2016-06-14', 'day_of_week': 2, 'time': '08-00-00', 'name': 'u2', 'trans_type': 'fuel/gas', 'amount': 48.9}"
JSON = '{"date": "2016-06-15", "day_of_week": 3, "time": "12-00-05", "name": "\\u00d1avi", "trans_type": "gift", "amount": 12}'


def lines_df(spark, lines):
    return spark.createDataFrame([(f"archive/card-transactions/2016/06/14/09/part-00-000.jsonl", i + 1, l)
                                  for i, l in enumerate(lines)], "path string, line_no long, line string")


def test_single_quoted_and_json_lines_parse(spark):
    rows = parse_lines(lines_df(spark, [GOOD, JSON])).orderBy("line_no").collect()
    assert rows[0]["trans_type"] == "fuel/gas" and rows[0]["amount"] == 48.9 and rows[0]["is_valid"]
    assert rows[1]["name"] == "Ñavi" and rows[1]["amount"] == 12.0 and rows[1]["is_valid"]


@pytest.mark.parametrize("line", [
    "", "null", "[]", "# rotated", "{bad", GOOD + " trailing", GOOD + GOOD,
    GOOD + "]", GOOD + "] junk", GOOD + "],[" + GOOD,
    GOOD.replace("'u2'", "None"),
    '{"date": "2016-06-15", "day_of_week": 3, "time": "12-00-05", "name": "a", "trans_type": "b", "amount": NaN}',
])
def test_not_one_complete_record_gives_null_fields(spark, line):
    row = parse_lines(lines_df(spark, [line])).first()
    assert [row[f] for f in ("date", "day_of_week", "time", "name", "trans_type", "amount")] == [None] * 6
    assert row["is_valid"] is False


def test_wrong_kind_field_is_null_alone(spark):
    quoted = GOOD.replace("48.9", "'48.9'")
    row = parse_lines(lines_df(spark, [quoted])).first()
    assert row["amount"] is None and row["name"] == "u2" and row["is_valid"] is False


def test_only_a_quoted_value_of_the_record_itself_is_a_name(spark):
    number = JSON.replace('"\\u00d1avi"', '5, "shop": {"name": "inner"}')
    escaped = JSON.replace('"name"', '"n\\u0061me"')
    rows = parse_lines(lines_df(spark, [number, escaped])).orderBy("line_no").collect()
    assert rows[0]["name"] is None and rows[0]["trans_type"] == "gift" and not rows[0]["is_valid"]
    assert rows[1]["name"] == "Ñavi" and rows[1]["is_valid"]


@pytest.mark.parametrize("date,time,dow,ok", [
    ("2016-02-29", "23-59-59", 1, True), ("2016-02-30", "08-00-00", 1, False),
    ("2015/06/07", "08-00-00", 1, False), ("2015-6-7", "08-00-00", 1, False),
    ("2016-13-40", "08-00-00", 1, False), ("2016-06-01", "08:00:00", 1, False),
    ("2016-06-01", "24-00-00", 1, False), ("2016-06-01", "08-00-00", 0, False),
    ("2016-06-01", "08-00-00", 8, False), ("2016-06-01", "08-00-00", 7, True),
])
def test_validity_rule(spark, date, time, dow, ok):
    df = spark.createDataFrame([(date, dow, time, "n", "c", 1.0)], WIRE)
    assert E.card_txn_records(df).first()["reason"] is None if ok else \
        E.card_txn_records(df).first()["reason"] is not None


def test_rounding_half_up_on_shortest_form(spark):
    df = spark.createDataFrame([(x,) for x in [2.675, 1.005, 0.125, 10.004, -2.675]], "a double")
    assert [float(r[0]) for r in df.select(cents("a")).collect()] == [2.68, 1.01, 0.13, 10.0, -2.68]


def test_rounding_is_per_purchase_and_repeats_count(spark):
    rows = [("2016-06-01", 3, "08-00-00", "n", "c", 1.004)] * 2 + [("2016-06-01", 3, "08-00-00", "n", "c", -5.0)]
    history = E.enrich(E.card_txn_records(spark.createDataFrame(rows, WIRE)), "drop")
    assert float(history.agg(F.sum("amount")).first()[0]) == -3.0


def test_invalid_rows_fail_by_default_and_drop_on_request(spark):
    rows = [("2016-06-01", 3, "08-00-00", "n", "c", 1.0), ("2016-06-01", 3, "08-00-00", None, "c", 1.0)]
    records = E.card_txn_records(spark.createDataFrame(rows, WIRE))
    assert E.enrich(records, "drop").count() == 1
    with pytest.raises(Exception, match="missing name"):
        E.enrich(records).collect()
    assert [r["reason"] for r in E.quarantine(records).collect()] == ["missing name"]


def test_calendar_edges(spark):
    df = spark.createDataFrame([(dt.date(2016, 3, 31),), (dt.date(2016, 4, 1),), (dt.date(2016, 12, 31),),
                                (dt.date(2016, 6, 19),)], "d date")
    rows = df.select(quarter_label("d").alias("q"), iso_weekday("d").alias("w"),
                     weekday_name(iso_weekday("d")).alias("n")).collect()
    assert [r["q"] for r in rows] == ["2016-Q1", "2016-Q2", "2016-Q4", "2016-Q2"]
    assert (rows[3]["w"], rows[3]["n"]) == (7, "Sunday")
    odd = spark.createDataFrame([(0,), (8,), (None,)], "w int").select(weekday_name("w")).collect()
    assert [r[0] for r in odd] == ["nothing"] * 3
    assert monthly_points(dt.date(2016, 3, 1)) == ["2015-12", "2016-01", "2016-02", "2016-03"]
    assert monthly_points(dt.date(2016, 5, 31)) == ["2016-02", "2016-03", "2016-04", "2016-05"]


def test_broker_time_fields_ignore_session_zone(spark):
    ts = dt.datetime(2016, 6, 19, 23, 59, 58, 900000, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = df.select(utc_date("t").alias("d"), utc_hyphen_time("t").alias("h"),
                        iso_weekday(utc_date("t")).alias("w")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row["d"], row["h"], row["w"]) == (dt.date(2016, 6, 19), "23-59-58", 7)


def test_messages_keep_their_key(spark):
    msgs = spark.createDataFrame([(0, 5, JSON), (1, 7, "not json")], "partition int, offset long, value string")
    rows = {r["offset"]: r for r in parse_messages(msgs).collect()}
    assert rows[5]["is_valid"] and rows[7]["is_valid"] is False and rows[7]["date"] is None


def test_archive_range_is_by_arrival_folder(spark):
    lines = spark.createDataFrame([
        ("archive/card-transactions/2016/05/31/23/part-00-000.jsonl", 1, GOOD),
        ("archive/card-transactions/2016/06/01/00/part-00-000.jsonl", 1, GOOD),
        ("archive/card-transactions/2016/06/14/23/part-00-000.jsonl", 1, "junk"),
        ("archive/card-transactions/2016/06/15/00/part-00-000.jsonl", 1, GOOD),
    ], "path string, line_no long, line string")
    got = read_archive_range(lines, dt.date(2016, 6, 1), dt.date(2016, 6, 14)).collect()
    assert sorted(r["path"][26:36] for r in got) == ["2016/06/01", "2016/06/14"]


def test_messages_must_be_strict_json(spark):
    msgs = spark.createDataFrame([(0, 1, GOOD), (0, 2, JSON)], "partition int, offset long, value string")
    rows = {r["offset"]: r for r in parse_messages(msgs).collect()}
    assert rows[1]["date"] is None and rows[1]["is_valid"] is False
    assert rows[2]["is_valid"]


def test_number_in_string_field_is_null(spark):
    line = GOOD.replace("'fuel/gas'", "5")
    row = parse_lines(lines_df(spark, [line, JSON.replace('"gift"', '{"k": 1}')])).orderBy("line_no").collect()
    assert row[0]["trans_type"] is None and row[0]["name"] == "u2" and row[0]["is_valid"] is False
    assert row[1]["trans_type"] is None and row[1]["name"] == "Ñavi"


def test_budget_bands_with_a_per_holder_budget(spark):
    from cardspend.functions import budget_band
    df = spark.createDataFrame([(999.99, 2000.0), (1000.0, 2000.0), (1700.0, 2000.0), (2000.0, 2000.0),
                                (-5.0, 2000.0), (150.0, 300.0), (299.0, 300.0)], "spend double, budget double")
    bands = [r[0] for r in df.select(budget_band("spend", F.col("budget"))).collect()]
    assert bands == ["well_under", "on_track", "near_limit", "over_budget", "well_under", "on_track", "near_limit"]


def test_texts_that_close_the_record_early_are_no_records(spark):
    """Made-up texts that hold one complete object and then more."""
    from cardspend.sources.records import parse_records
    record = '{"date":"2016-06-15","day_of_week":3,"time":"12-00-00","name":"u1","trans_type":"toy","amount":5}'
    ends = ["", "]", "]}", '],"end":1}', '],"end":1,"x":[', ',{"end_mark":1}', ',{"end_mark":1}]', ",", ",null", " x", ', {"a":"']
    texts = spark.createDataFrame([(i, record + end) for i, end in enumerate(ends)] + [(99, None), (98, "null"), (97, f"[{record}]")], "i int, t string")
    found = parse_records(texts, "t", ["i"], single_quotes=False).collect()
    assert len(found) == len(ends) + 3
    assert [r.i for r in found if r["name"] is not None] == [0]


def test_dates_and_amounts_at_the_edges(spark):
    rows = [("2016-02-29", 9999999999999998.0), ("2015-02-29", 1e16), ("2016-06-15\n", -1e16), (" 2016-06-15", float("nan")), ("2016-6-15", 0.0)]
    found = spark.createDataFrame(rows, "date string, amount double").select(
        parsed_date(F.col("date")).alias("date"), fits_cents(F.col("amount")).alias("fits"), cents("amount").isNotNull().alias("has_cents")).collect()
    assert [r.date for r in found] == [dt.date(2016, 2, 29), None, None, None, None]
    assert [r.fits for r in found] == [r.has_cents for r in found] == [True, False, False, False, True]
