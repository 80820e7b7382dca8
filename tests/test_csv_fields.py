"""The partial field readers agree with the full CSV splitter on every line,
including malformed quoting."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ratewise.functions.text import csv_field, has_field, has_fields, split_csv_fields

EDGE_LINES = ['', ',', ',,', '"', '""', '"a,b",c,d,e', 'a,"b""c",d,e', '"a"b,c,d,e', 'a,b,c', 'a,b,c,',
              '"x,y', '"a"b",c,d,"e"', 'a,,"",d', '"",",",""",d', None]


def random_lines(count: int, seed: int = 11) -> list[str]:
    rng = random.Random(seed)
    alphabet = ['a', 'b', 'ab', ',', '"', '"', ' ', '\r']
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 14))) for _ in range(count)]


def test_partial_readers_match_full_split(spark):
    lines = EDGE_LINES + random_lines(5000)
    df = spark.createDataFrame([(line,) for line in lines], "raw string")
    rows = df.select(split_csv_fields(F.col("raw")).alias("fields"),
                     *[csv_field(F.col("raw"), i).alias(f"f{i}") for i in range(5)],
                     *[has_fields(F.col("raw"), n).alias(f"h{n}") for n in range(6)]).collect()
    for row in rows:
        fields = row["fields"]
        for i in range(5):
            expected = None if fields is None or len(fields) <= i else fields[i]
            assert row[f"f{i}"] == expected, (fields, i)
        for n in range(6):
            expected = None if fields is None else len(fields) >= n
            assert row[f"h{n}"] == expected, (fields, n)


def test_whole_field_membership_matches_full_split(spark):
    names = ["ab", "a", "a b", ""]
    lines = EDGE_LINES + ['ab', '"ab"', 'x,"ab"', '"ab"x,ab', '"a,b",ab', '"a""b",a'] + random_lines(5000, seed=3)
    df = spark.createDataFrame([(line,) for line in lines], "raw string")
    rows = df.select(split_csv_fields(F.col("raw")).alias("fields"),
                     *[has_field(F.col("raw"), n).alias(f"m{i}") for i, n in enumerate(names)]).collect()
    for row in rows:
        for i, name in enumerate(names):
            expected = None if row["fields"] is None else name in row["fields"]
            assert row[f"m{i}"] == expected, (row["fields"], name)
