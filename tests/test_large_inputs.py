"""What keeps jobs fast on large inputs gives the same results as the plain way. All texts and names are made up for the tests."""

from __future__ import annotations

import random
import re
import tracemalloc
import uuid
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from ratewise.functions.text import any_of
from ratewise.operators import billing as B
from ratewise.plans import billing
from ratewise.sinks.stores import write_detail_by_match


@pytest.mark.parametrize("names", [[""], ["a"], ["eu", "eu-prod", "us.1"], ["a|b", "a(b", "a"], ["north", "nord", "norm", "n"]])
def test_shared_pattern_finds_what_single_names_find(names):
    rng = random.Random(1)
    alphabet = "".join(names) + "x -"
    for _ in range(500):
        text = "".join(rng.choice(alphabet) for _ in range(rng.randrange(12)))
        assert bool(re.search(any_of(names), text)) == any(name in text for name in names), text


def test_thousands_of_names_in_one_pattern(spark):
    rng = random.Random(2)
    names = ["region-" + "".join(rng.choice("abcdefghij.+") for _ in range(6)) for _ in range(5000)]
    texts = [f"x,{rng.choice(names)[:rng.choice([9, 13])]},y" for _ in range(300)]
    rows = spark.createDataFrame([(t,) for t in texts], "raw string").select("raw", F.col("raw").rlike(any_of(names)).alias("hit"))
    assert all(r["hit"] == any(name in r["raw"] for name in names) for r in rows.collect())


def tree_log(text):
    """The entries of a job log, read from its whole tree."""
    try:
        root = ET.fromstring(text)
    except ET.ParseError:
        return {"well_formed": False, "job_name": None, "messages": []}
    local = lambda element: element.tag.split("}")[-1]
    job = next((child for child in root if local(child) == "Job"), None)
    return {"well_formed": True, "job_name": None if job is None else job.get("name"), "messages": [
        {"type": m.get("type"), "time": m.get("time"), "text": m.text or None} for m in root.iter() if local(m) == "message"]}


def test_stored_detail_meets_summary_rows_without_a_shuffle(spark, small_dir):
    table = f"detail_{uuid.uuid4().hex}"
    detail = spark.read.parquet(f"{small_dir}/usage_detail.parquet")
    summary = B.normalize_summary(spark.read.parquet(f"{small_dir}/usage_summary.parquet"))
    write_detail_by_match(detail, table)
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        shuffles = [B.last_detail_line(summary, source)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
                    for source in (detail, spark.table(table))]
        assert shuffles[1] == shuffles[0] - 1
        plain, stored = (B.last_detail_line(summary, source) for source in (detail, spark.table(table)))
        assert plain.count() > 0 and plain.exceptAll(stored).isEmpty() and stored.exceptAll(plain).isEmpty()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    rows = [sorted(map(str, billing.billing_extract(spark, small_dir, detail_table=t).collect())) for t in (None, table)]
    assert rows[0] == rows[1]
    spark.sql(f"drop table {table}")
