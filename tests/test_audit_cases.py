"""Hand-worked cases of the coverage, delivery, job-log, routing and alert operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ratewise.functions import periods as P
from ratewise.functions.text import split_csv_fields
from ratewise.operators import coverage as C
from ratewise.operators import routing as R
from ratewise.sources.records import scan_region_rules, scan_usage_records

UTC = dt.timezone.utc
LISTING = "path string, is_dir boolean, length bigint, modified_at timestamp"


def listing(spark, entries):
    t = dt.datetime(2024, 1, 31, tzinfo=UTC)
    rows = [(p, p.endswith("/") or not p.rsplit("/", 1)[-1].count("."), 4096, t) if isinstance(p, str) else p
            for p in entries]
    rows = [(p.rstrip("/"), d, 4096 if d else n, m) for p, d, n, m in rows]
    return spark.createDataFrame(rows, LISTING)


def test_calendar_helpers():
    assert P.check_days("2016-03-01", "CURMON") == (dt.date(2016, 2, 1), dt.date(2016, 2, 29))
    assert P.check_days("2016-03-02", "CURMON") == (dt.date(2016, 3, 1), dt.date(2016, 3, 1))
    assert P.hour_slot_range("2024-01-31T02:59:00Z", "up_to_now") == (0, 2)
    assert P.hour_slot_range("2024-01-31T02:59:00Z", "all_day") == (0, 23)
    with pytest.raises(ValueError):
        P.as_date("2017-02-31")


def test_strict_dates(spark):
    df = spark.createDataFrame([("2017-02-31",), ("01/01/2018",), (" 2024-01-03",), ("2024-01-03",)], "t string")
    got = [r[0] for r in df.select(P.parse_date_strict(F.col("t"))).collect()]
    assert got == [None, None, None, dt.date(2024, 1, 3)]


def test_csv_fields(spark):
    rows = [('a,"b,""c""",,d',), ("",), ('x,"unterminated,y',)]
    got = [r[0] for r in spark.createDataFrame(rows, "raw string").select(split_csv_fields(F.col("raw"))).collect()]
    assert got == [["a", 'b,"c"', "", "d"], [], ["x", '"unterminated', "y"]]


def test_provider_classes(spark):
    df = spark.createDataFrame([("X_VMWARE_nova",), ("X_VMWARE_cinder",), ("X_swift",), ("Y_cinder ",), ("Y_NOVA",),
                                ("Y_cinder",), (None,)], "provider_name string")
    got = {r["provider_name"]: (r["process"], r["status"]) for r in C.classify_providers(df).collect()}
    assert got == {"X_VMWARE_nova": ("nova_compute", "checked"), "X_VMWARE_cinder": (None, "skipped"),
                   "X_swift": (None, "invalid"), "Y_cinder ": (None, "invalid"), "Y_NOVA": (None, "invalid"),
                   "Y_cinder": ("cinder_volume", "checked")}


def test_required_fields_must_be_whole(spark):
    lines = spark.createDataFrame([("/srv/h/collector/nova_compute/F_nova/20240101.txt",
                                    "u,20240101,x,10:15:00,ActionInProgress,NetworkZone=a,TemplateName,t\r")],
                                  "path string, raw string")
    rec = scan_usage_records(lines)
    missing = C.records_missing_metadata(rec).collect()
    assert missing[0]["missing"] == ["NetworkZone"] and not missing[0]["raw"].endswith("\r")


def test_off_hour_record_leaves_the_hour_missing(spark):
    lines = spark.createDataFrame([("/srv/h/collector/nova_compute/F_nova/20240131.txt",
                                    "u,20240131,x,10:15:00,ActionInProgress,a,NetworkZone,b,TemplateName,c")],
                                  "path string, raw string")
    inv = listing(spark, ["/srv/h/", "/srv/h/collector/", "/srv/h/collector/nova_compute/",
                          "/srv/h/collector/nova_compute/F_nova/",
                          ("/srv/h/collector/nova_compute/F_nova/20240131.txt", False, 50,
                           dt.datetime(2024, 1, 31, tzinfo=UTC))])
    providers = spark.createDataFrame([("F_nova",)], "provider_name string")
    found = C.audit_hourly_coverage(scan_usage_records(lines), inv, providers, "2024-01-31",
                                    "2024-01-31T10:30:00Z", "current").collect()
    assert [(r["kind"], r["slot"]) for r in found] == [("missing_hour", "10:00:00")]
    assert found[0]["message"] == "Missing MCS entries for 10:00:00 (process: nova_compute, feed: F_nova)"


def test_no_providers_is_reported_once(spark):
    inv = listing(spark, ["/srv/h/"])
    empty = spark.createDataFrame([], "provider_name string")
    lines = spark.createDataFrame([], "path string, raw string")
    found = C.audit_hourly_coverage(scan_usage_records(lines), inv, empty, "2024-01-31", "2024-01-31T10:30:00Z",
                                    "up_to_now").collect()
    assert [r["kind"] for r in found] == ["no_providers"]


def test_routing_on_and_after_go_live(spark):
    rules = spark.createDataFrame([(1, "prod", "c", [("EU_nova", "2018-03-29"), ("US_nova", "2018-01-01")]),
                                   (2, "Prod", "c", [("AP_nova", "2018-01-01")]),
                                   (3, "prod", "c", [("BAD", "2018-02-30")])],
                                  "group_no int, type string, consolidation string, "
                                  "regions array<struct<name:string,date:string>>")
    entries = scan_region_rules(rules)
    on = {r["name"]: r["is_prod"] for r in R.classify_regions(entries, "2018-03-28").collect()}
    assert on == {"EU_nova": False, "US_nova": True, "AP_nova": False, "BAD": False}
    lines = spark.createDataFrame([("/srv/h/collector/p/f/20180328.txt", "x,EU_nova,US_nova\r"),
                                   ("/srv/h/collector/p/f/20180328.txt", "x,EU_nova"),
                                   ("/srv/h/collector/p/f/20180329.txt", "x,EU_nova"),
                                   ("/srv/h/collector/p/f/20180329.txt", "x,AP_nova")], "path string, raw string")
    routes = [(r["raw"], r["route"]) for r in R.route_records(lines, entries).collect()]
    assert routes == [("x,EU_nova,US_nova\r", "prod"), ("x,EU_nova", "non_prod"), ("x,EU_nova", "prod"),
                      ("x,AP_nova", "non_prod")]
