import datetime as dt

from pyspark.sql import functions as F

from starhouse.functions.calendar import date_key, horizon_end, horizon_start, is_weekend, weekday_name
from starhouse.functions.cleansing import digits_to_long, full_name, parse_date_text
from starhouse.functions.holidays import us_holidays


def _one_col(spark, values, expr, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_name}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_digit_rule_keeps_plain_digits(spark):
    assert _one_col(spark, ["7", "007"], digits_to_long) == [7, 7]


def test_digit_rule_zeroes_everything_else(spark):
    odd = ["-3", "+3", "1.0", " 7", "7\n", "", None, "9" * 20, "NA", "٣"]
    assert _one_col(spark, odd, digits_to_long) == [0] * len(odd)


def test_time_rule(spark):
    good = _one_col(spark, ["2005-05-24 22:53:30", "2005-05-25"], parse_date_text)
    assert good == [dt.date(2005, 5, 24), dt.date(2005, 5, 25)]
    bad = ["", "x", "2005-02-30", "2005-05-24 junk", "0000-00-00 00:00:00", "2005-05-24 24:00:00", None]
    assert _one_col(spark, bad, parse_date_text) == [None] * len(bad)


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("a", None), ("ANA", "DIAZ")], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == [None, "ANA DIAZ"]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2005, 5, 28),)], "d date")
    row = df.select(date_key("d"), weekday_name("d"), is_weekend("d"), F.quarter("d")).first()
    assert tuple(row) == (20050528, "Saturday", True, 2)


def test_horizons(spark):
    days = [dt.date(2024, 1, 26), dt.date(2024, 5, 26), dt.date(2024, 6, 26)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [tuple(r) for r in df.select(horizon_start("d"), horizon_end("d"),
                                       F.datediff(horizon_end("d"), horizon_start("d")) + 1).collect()]
    assert got == [(dt.date(2024, 1, 1), dt.date(2024, 12, 31), 366),
                   (dt.date(2024, 5, 1), dt.date(2025, 5, 31), 396),
                   (dt.date(2024, 6, 1), dt.date(2025, 6, 30), 395)]


def _md(rows):
    return sorted(r[0].strftime("%m-%d") for r in rows)


def test_holidays_2005(spark):
    assert _md(us_holidays(spark, 2005, 2005).collect()) == [
        "01-01", "01-17", "02-21", "05-30", "07-04", "09-05", "10-10", "11-11", "11-24", "12-25", "12-26"]


def test_holidays_2021_include_observed_days_and_next_new_year(spark):
    assert _md(us_holidays(spark, 2021, 2021).collect()) == [
        "01-01", "01-18", "02-15", "05-31", "06-18", "06-19", "07-04", "07-05", "09-06", "10-11", "11-11",
        "11-25", "12-24", "12-25", "12-31"]
