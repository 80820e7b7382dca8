"""Hand-worked billing cases: the month-end extract of a tiny rating database."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ratewise.functions.periods import previous_period
from ratewise.operators import billing as B
from ratewise.plans.billing import EXPORT_ORDER
from ratewise.sinks.delimited import export_lines, write_text_file

SUMMARY = ("load_id long, year int, period int, account_code string, usage_start timestamp_ntz, "
           "usage_end timestamp_ntz, rate_code string, resource_units decimal(18,8), rate_value decimal(18,8), "
           "money_value decimal(18,4), accounting_start date, accounting_end date, rate_table string")
DETAIL = ("load_id long, detail_uid long, detail_line int, account_code string, usage_start timestamp_ntz, "
          "usage_end timestamp_ntz, rate_code string, resource_units decimal(18,8), money_value decimal(18,4), "
          "accounting_start date, accounting_end date")
IDENTS = "load_id long, detail_uid long, detail_line int, ident_number int, ident_value string"
NAMES = "ident_number int, ident_name string"

FEB = (dt.date(2018, 2, 1), dt.date(2018, 2, 28))
JAN = (dt.date(2018, 1, 1), dt.date(2018, 1, 31))


def day(d: int, month: int = 2):
    return dt.datetime(2018, month, d), dt.datetime(2018, month, d, 23, 59, 59)


def summary_rows():
    def row(acct, start_end, rate, units, rate_value, money, period=2, acc=FEB):
        return (1, 2018, period, acct.ljust(24), *start_end, rate.ljust(10), Decimal(units), Decimal(rate_value),
                Decimal(money), *acc, "STD")
    return [row("A1", day(1), "CPU", "2", "0.50", "1.00"), row("A1", day(2), "CPU", "4", "1.00", "4.00"),
            row("A1", day(3), "MEM", "8", "0.25", "2.00"), row("B2", day(1), "CPU", "1", "0.50", "0.50"),
            row("A1", day(31, 1), "CPU", "9", "0.50", "4.50", period=1, acc=JAN)]


def detail_rows():
    def row(line, d):
        start = dt.datetime(2018, 2, d, line)
        return (1, 10, line, "A1".ljust(24), start, start + dt.timedelta(hours=1), "CPU".ljust(10), Decimal("1"),
                Decimal("1"), *FEB)
    return [row(1, 1), row(2, 2)]


def frames(spark):
    summary = spark.createDataFrame(summary_rows(), SUMMARY)
    detail = spark.createDataFrame(detail_rows(), DETAIL)
    idents = spark.createDataFrame([(1, 10, 1, 3, "old"), (1, 10, 2, 1, "A1"), (1, 10, 2, 2, "eu-prod"),
                                    (1, 10, 2, 3, "vm7")], IDENTS)
    names = spark.createDataFrame([(1, "ACCOUNT_CODE"), (2, "REGION"), (3, "VM")], NAMES)
    return summary, detail, idents, names


def test_previous_period_examples():
    assert previous_period("2018-03-01") == (2018, 2)
    assert previous_period("2019-01-01") == (2018, 12)


def test_month_end_extract_line(spark, scratch):
    summary, detail, idents, names = frames(spark)
    year, period = previous_period("2018-03-01")
    rows = B.billing_extract_rows(B.select_billing_period(summary, year, period), detail, idents, names,
                                  "%eu-prod%")
    lines = export_lines(rows, EXPORT_ORDER)
    got = [r["line"] for r in lines.orderBy("line_no").collect()]
    assert got == ['2018,2,"A1",20180201,20180203,2,2,CPU,6.00000000,0.75000000,5.00,'
                   'MEM,8.00000000,0.25000000,2.00,2,REGION,"eu-prod",VM,"vm7"']
    target = f"{scratch}/export.txt"
    write_text_file(spark, lines, target)
    with open(target, encoding="utf-8") as handle:
        assert handle.read() == got[0] + "\n"


def test_account_without_detail_is_reported(spark):
    summary, detail, idents, names = frames(spark)
    dropped = B.accounts_without_detail(B.select_billing_period(summary, 2018, 2), detail, idents, names).collect()
    assert [(r["account_code"], r["reason"], r["n_summary_rows"], r["money_value"]) for r in dropped] == [
        ("B2", "no_detail", 1, Decimal("0.5000"))]


def test_null_parts_are_counted_but_not_packed(spark):
    rows = [(1, 2018, 2, "C3", *day(1), "CPU", Decimal("1"), None, Decimal("1"), *FEB, "STD"),
            (1, 2018, 2, "C3", *day(1), "NET", Decimal("2"), Decimal("0.1"), Decimal("0.2"), *FEB, None)]
    packed = B.pack_rates(B.rate_totals(B.normalize_summary(spark.createDataFrame(rows, SUMMARY)))).collect()
    assert [(r["num_rus"], r["rus"]) for r in packed] == [(2, "NET,2.00000000,0.10000000,0.20")]


def test_mean_rate_rounds_half_up(spark):
    rows = [(1, 2018, 2, "D4", *day(d), "CPU", Decimal("1"), Decimal(v), Decimal("1"), *FEB, "STD")
            for d, v in ((1, "0.00000001"), (2, "0.00000002"))]
    totals = B.rate_totals(B.normalize_summary(spark.createDataFrame(rows, SUMMARY))).collect()
    assert totals[0]["rate_value"] == Decimal("0.00000002")


def test_hourly_spine_keeps_minutes_and_skips_empty_ranges(spark):
    rows = [(1, 2018, 2, "A", dt.datetime(2018, 2, 1, 0, 30), dt.datetime(2018, 2, 1, 3), "R", Decimal(1), None, None,
             *FEB, "STD"),
            (1, 2018, 2, "A", dt.datetime(2018, 2, 1), dt.datetime(2018, 2, 1), "R", Decimal(1), None, None, *FEB,
             "STD")]
    hours = [r["hour_ts"] for r in B.hourly_spine(spark.createDataFrame(rows, SUMMARY)).orderBy("hour_ts").collect()]
    assert hours == [dt.datetime(2018, 2, 1, 0, 30), dt.datetime(2018, 2, 1, 1, 30), dt.datetime(2018, 2, 1, 2, 30)]


def test_export_renders_nulls_dates_and_text(spark):
    df = spark.createDataFrame([(None, dt.date(2018, 2, 1), '"x"')], "a string, b date, c string")
    lines = export_lines(df.withColumn("k", F.lit(1)), ["k"], columns=["a", "b", "c"]).collect()
    assert [r["line"] for r in lines] == ['None,20180201,"x"']
