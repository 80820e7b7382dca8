"""Hand-worked cases of delivery latency, month-over-month change and the
hourly profile of feeds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ratewise.operators import billing as B
from ratewise.operators import coverage as C
from ratewise.sources.records import scan_usage_records

UTC = dt.timezone.utc
LISTING = "path string, is_dir boolean, length bigint, modified_at timestamp"
SUMMARY = ("load_id long, year int, period int, account_code string, usage_start timestamp_ntz, "
           "usage_end timestamp_ntz, rate_code string, resource_units decimal(18,8), rate_value decimal(18,8), "
           "money_value decimal(18,4), accounting_start date, accounting_end date, rate_table string")


def test_account_period_change_across_a_year_and_a_gap(spark):
    def row(year, period, account, units, money):
        start = dt.datetime(year, period, 1)
        return (1, year, period, account, start, start, "CPU", Decimal(units), Decimal("1"),
                None if money is None else Decimal(money), start.date(), start.date(), "STD")
    rows = [row(2023, 11, "A", "2", "2"), row(2023, 11, "B", "3", "3"), row(2023, 12, "A", "5", None),
            row(2023, 12, "A", "1", "4"), row(2024, 2, "A", "1", "1")]
    out = B.account_period_change(spark.createDataFrame(rows, SUMMARY)).collect()
    got = {(r["year"], r["period"], r["account_code"]):
           (r["resource_units"], r["money_value"], r["previous_units"], r["previous_money"], r["units_change"])
           for r in out}
    assert got == {
        (2023, 11, "A"): (Decimal("2"), Decimal("2"), 0, 0, Decimal("2")),
        (2023, 11, "B"): (Decimal("3"), Decimal("3"), 0, 0, Decimal("3")),
        (2023, 12, "A"): (Decimal("6"), Decimal("4"), Decimal("2"), Decimal("2"), Decimal("4")),
        (2023, 12, "B"): (0, 0, Decimal("3"), Decimal("3"), Decimal("-3")),
        (2024, 2, "A"): (Decimal("1"), Decimal("1"), 0, 0, Decimal("1")),
    }


def test_feed_hour_profile_counts_exact_hours_per_day(spark):
    path = "/srv/h/collector/nova_compute/A_nova/{}.txt"
    lines = [
        (path.format("20240101"), 'U,1,1,00:00:00,x'),
        (path.format("20240101"), 'U,1,1,00:00:00,y'),
        (path.format("20240101"), 'U,1,1,01:00:00'),
        (path.format("20240102"), '"a,b",1,1,00:00:00'),
        (path.format("20240102"), 'U,1,1,02:30:00'),
        (path.format("20240103"), 'U,1,1'),
        (path.format("2024013x"), 'U,1,1,03:00:00'),
        ("/srv/h/upload/job/A_nova/20240101.txt", 'U,1,1,04:00:00'),
    ]
    records = scan_usage_records(spark.createDataFrame(lines, "path string, raw string"))
    profile = {r["slot"]: (r["days_with_records"], r["days_observed"], r["share"])
               for r in C.feed_hour_profile(records).collect()}
    assert len(profile) == 24
    assert profile["00:00:00"] == (2, 3, 2 / 3)
    assert profile["01:00:00"] == (1, 3, 1 / 3)
    assert profile["02:00:00"] == profile["03:00:00"] == profile["04:00:00"] == (0, 3, 0.0)
