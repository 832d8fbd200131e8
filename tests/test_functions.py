import datetime as dt

from pyspark.sql import functions as F

from paddock.plans.qualifying import lap_ms
from paddock.functions.columns import duration_ms, full_name, is_marker, place_number, race_start, strip_missing


def test_race_start_accepts_only_two_digit_clock_times(spark):
    times = ["14:10:00", "14:10", "14:10:00Z", "4:05:06", "\\N", None, "25:00:00", "04:05:06"]
    df = spark.createDataFrame([(dt.date(2020, 1, 1), t) for t in times], "d date, t string")
    got = [r.ts for r in df.select(race_start("d", "t").alias("ts")).collect()]
    assert got == [dt.datetime(2020, 1, 1, 14, 10), None, None, None, None, None, None, dt.datetime(2020, 1, 1, 4, 5, 6)]


def test_race_start_is_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([(dt.date(2020, 6, 1), "12:00:00")], "d date, t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        epoch = df.select(F.unix_timestamp(race_start("d", "t")).alias("e")).first().e
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert epoch == int(dt.datetime(2020, 6, 1, 12, tzinfo=dt.timezone.utc).timestamp())


def test_race_start_null_date(spark):
    df = spark.createDataFrame([(None, "12:00:00")], "d date, t string")
    assert df.select(race_start("d", "t").alias("ts")).first().ts is None


def test_duration_forms(spark):
    cases = {"1:16:46.150": 4_606_150, "1:23.456": 83_456, "12:03.001": 723_001, "21.250": 21_250, "7.005": 7_005,
             "1:2.345": None, "abc": None, "": None, "\\N": None, "123.4567": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.ms for r in df.select("t", duration_ms("t").alias("ms")).collect()}
    assert got == cases


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("Ann", "Ace"), ("Ed", None), (None, "X"), (" A", "B ")], "f string, s string")
    assert [r.n for r in df.select(full_name("f", "s").alias("n")).collect()] == ["Ann Ace", None, None, " A B "]


def test_markers(spark):
    df = spark.createDataFrame([("\\N",), ("",), (" ",), (None,), ("x",)], "t string")
    rows = df.select(is_marker("t").alias("m"), strip_missing("t").alias("s")).collect()
    assert [r.m for r in rows] == [True, True, False, None, False]
    assert [r.s for r in rows] == [None, None, " ", None, "x"]


def test_place_number_reads_text_as_number(spark):
    df = spark.createDataFrame([("10",), ("9",), ("x",)], "t string")
    assert sorted([r.p for r in df.select(place_number("t").alias("p")).collect()], key=lambda v: (v is None, v)) == [9, 10, None]


def test_durations_reject_two_hour_digits_and_line_breaks(spark):
    df = spark.createDataFrame([("1:02:03.004",), ("11:02:03.004",), ("1:02.003\n",), ("59.001",)], "t string")
    assert [r[0] for r in df.select(duration_ms("t")).collect()] == [3723004, None, None, 59001]


def test_qualifying_times_have_one_minute_digit_and_nothing_after(spark):
    texts = {"1:20.345": 80345, "11:20.345": None, "1:20.345\n": None, "1:20.34": None, "": None, "\\N": None, None: None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.ms for r in df.select("t", lap_ms("t").alias("ms")).collect()} == texts
