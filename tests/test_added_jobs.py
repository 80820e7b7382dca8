"""Period checks, outages, gap filling, demand and recurring errors against plain Python versions."""

from __future__ import annotations

import datetime as dt
import re
import string
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ratewise.plans import billing, coverage, joblogs, metering
from ratewise.sources.tables import read_table


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_shared_charges_are_divided_without_loss(spark, tables):
    money = defaultdict(Decimal)
    for r in billing.select_billing_period(spark, tables).collect():
        money[r["rate_code"], r["account_code"]] += r["money_value"] or 0
    given = dict.fromkeys(money, 0)
    for rate in {rate for rate, _ in money}:
        shared = int(money.get((rate, "SHARED_PLATFORM_OPS"), 0) * 10_000)
        others = {a: int(m * 10_000) for (r, a), m in money.items() if r == rate and m > 0 and a != "SHARED_PLATFORM_OPS"}
        if shared > 0 and others:
            total = sum(others.values())
            given[rate, "SHARED_PLATFORM_OPS"] = -shared
            left = shared - sum(shared * m // total for m in others.values())
            for i, a in enumerate(sorted(others, key=lambda a: (-(shared * others[a] % total), a.encode()))):
                given[rate, a] = shared * others[a] // total + (i < left)
    expected = Counter((*key, money[key], Decimal(given[key]) / 10_000) for key in money)
    assert rows(billing.allocate_shared_charges(spark, tables)) == expected and any(given.values())


def test_doubtful_charges(spark, tables):
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    charges = Counter(billing.select_billing_period(spark, tables).collect())
    expected, accounts = Counter(), defaultdict(list)
    for c, n in charges.items():
        kinds = ["repeated_charge"] * (n > 1)
        if c["rate_value"] is None or c["money_value"] is None:
            kinds.append("missing_price")
        elif abs(c["money_value"] - c["resource_units"] * c["rate_value"]) >= Decimal("0.0001"):
            kinds.append("wrong_money")
        expected.update((k, c["account_code"], c["load_id"], c["rate_code"], c["usage_start"], n, c["money_value"]) for k in kinds)
        accounts[c["account_code"]] += [c["money_value"]] * n
    spellings = Counter(a.translate(lower) for a in accounts)
    for a, values in accounts.items():
        if spellings[a.translate(lower)] > 1:
            known = [v for v in values if v is not None]
            expected["split_account", a, None, None, None, len(values), sum(known) if known else None] += 1
    assert rows(billing.audit_billing_period(spark, tables)) == expected


def test_current_detail_replaces_reloads(spark, tables, scratch):
    found = billing.consolidate_detail_loads(spark, tables, f"{scratch}/detail", f"{scratch}/idents")
    newest = {}
    for r in read_table(spark, tables, "usage_detail").collect():
        key = r["detail_uid"], r["detail_line"]
        if key not in newest or r["load_id"] > newest[key]["load_id"]:
            newest[key] = r
    idents = Counter((r["load_id"], r["detail_uid"], r["detail_line"]) for r in read_table(spark, tables, "detail_idents").collect())
    columns = found.columns[:-1]
    expected = Counter((*(r[c] for c in columns), idents[r["load_id"], r["detail_uid"], r["detail_line"]]) for r in newest.values())
    assert rows(found) == expected
    assert spark.read.parquet(f"{scratch}/idents").count() == sum(r[-1] * n for r, n in expected.items())


def test_outages_and_backfill(spark, tables, scratch):
    missing = coverage.missing_hours(spark, tables)
    hours = defaultdict(set)
    for r in missing.collect():
        hours[r["host"], r["process"], r["feed"]].add(dt.datetime.combine(r["log_date"], dt.time(int(r["slot"][:2]))))
    expected, hour = Counter(), dt.timedelta(hours=1)
    for feed, gone in hours.items():
        for first in (h for h in gone if h - hour not in gone):
            last = first
            while last + hour in gone:
                last += hour
            expected[(*feed, first, last, (last - first) // hour + 1, last == dt.datetime(2024, 1, 31, 14))] += 1
    assert rows(coverage.feed_outages(spark, tables)) == expected

    added = coverage.backfill_missing_hours(spark, tables, store=f"{scratch}/store")
    path = re.compile(r"/srv/([^/]+)/upload/consolidation_([^/]+)/([^/]+)/(\d{8})\.txt")
    wanted = Counter()
    for r in read_table(spark, tables, "upload_lines").collect():
        place, fields = path.fullmatch(r["path"]), r["raw"].removesuffix("\r").split(",")
        if place and len(fields) > 3 and re.fullmatch(r"\d\d:00:00", fields[3].strip('"')):
            day = dt.datetime.strptime(place[4], "%Y%m%d")
            slot = fields[3].strip('"')
            if int(slot[:2]) < 24 and day + int(slot[:2]) * hour in hours[place[1], place[2], place[3]]:
                wanted[place[1], place[2], place[3], day.date(), slot, r["raw"]] += 1
    assert rows(added) == wanted
    after = coverage.missing_hours(spark, tables, line_store=f"{scratch}/store")
    assert rows(after) == rows(missing.join(added, missing.columns, "left_anti"))


def test_hourly_demand_adds_up(spark, tables, scratch):
    demand = metering.hourly_demand(spark, tables, rejects=f"{scratch}/rejects").collect()
    resources = {r["resource"] for r in demand}
    assert len(demand) == 720 * len(resources) > 0
    # Where no record is without a time, hours add up to the days' units.
    untimed = {re.split(",", r["raw"])[1] for r in spark.read.parquet(f"{scratch}/rejects").collect()}
    by_hour, by_day = Counter(), Counter()
    for r in demand:
        by_hour[r["hour_ts"].date(), r["resource"]] += r["units"]
    for r in metering.meter_usage(spark, tables, rejects=f"{scratch}/unusable").collect():
        by_day[r["usage_date"], r["resource"]] += r["units"]
    timed = [k for k in by_hour if k[0].strftime("%Y%m%d") not in untimed]
    assert all(by_hour[k] == by_day[k] for k in timed)
    for start, end in (("202402300000", "202403010000"), ("2024-01-01", "202403010000"), ("202401010000", "202401010000")):
        with pytest.raises(ValueError):
            metering.hourly_demand(spark, tables, start, end)


def test_recurring_errors(spark, tables):
    errors = joblogs.job_error_messages(spark, tables).collect()
    listed = {r["path"]: r["modified_at"] for r in read_table(spark, tables, "file_inventory").collect()}
    groups = defaultdict(list)
    for r in errors:
        groups[r["text"] and re.sub("[0-9]+", "#", r["text"])].append(r)
    expected = Counter()
    for pattern, found in groups.items():
        times = [listed[r["path"]] for r in found if r["path"] in listed]
        expected[(pattern, len(found), len({r["path"] for r in found}), len({(r["host"], r["job_id"]) for r in found}),
                  len({r["host"] for r in found}), min(times, default=None), max(times, default=None))] += 1
    assert rows(joblogs.recurring_job_errors(spark, tables)) == expected
