"""Hand-worked cases of alerts, reruns, long lines and odd configuration lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ratewise.functions.text import has_field
from ratewise.sources.records import scan_providers

RUN = dt.date(2024, 1, 31)


def test_field_search_on_a_line_of_many_fields(spark):
    lines = spark.createDataFrame([("x," * 200_000 + "Flavor",), ("x," * 200_000 + "Flavors",)], "line string")
    assert [r[0] for r in lines.select(has_field(F.col("line"), "Flavor")).collect()] == [True, False]


def test_registry_lines(spark):
    cases = [('{"provider_name":"a "}', "a ", True), ("{'provider_name':'a'}", None, False),
             ('{"provider_name":"a"} x', None, False), ("[1]", None, True), ("5", None, True), ("1,2", None, False),
             ('{"provider_name":5}', None, True), ('{"provider_name":{"b":1}}', None, True), ("", None, False)]
    lines = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "line_no int, raw string")
    got = {r["line_no"]: (r["provider_name"], r["parsed"]) for r in scan_providers(lines).collect()}
    assert got == {i: c[1:] for i, c in enumerate(cases)}
