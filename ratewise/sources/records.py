"""Usage records and configuration readers.

Usage lines arrive either as a table of ``(path, raw)`` or as the text files
themselves; both are parsed the same way, entirely with built-in column
expressions (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from ratewise.functions.paths import DEFAULT_ROOT, area_parts, path_components, plain_path
from ratewise.functions.periods import parse_date_strict
from ratewise.functions.text import split_csv_fields, strip_one_cr
from ratewise.operators.common import with_columns_once

REGION_RULES_FILE = StructType([
    StructField("regions", ArrayType(StructType([
        StructField("type", StringType()),
        StructField("consolidation", StringType()),
        StructField("regions", ArrayType(StructType([
            StructField("name", StringType()),
            StructField("date", StringType()),
        ]))),
    ]))),
])

RECIPIENT_GROUPS_FILE = StructType([
    StructField("groups", ArrayType(StructType([
        StructField("name", StringType()),
        StructField("description", StringType()),
        StructField("members", ArrayType(StringType())),
    ]))),
])


def read_usage_files(spark: SparkSession, pattern: str) -> DataFrame:
    """``(path, raw)`` of every line of the text files matching ``pattern``.

    Lines are split at ``\\n`` only, so a trailing carriage return stays in
    ``raw``; empty files produce no rows.
    """
    return (spark.read.option("lineSep", "\n").text(pattern)
            .select(plain_path(F.col("_metadata.file_path")).alias("path"), F.col("value").alias("raw")))


def scan_usage_records(lines: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """``host, process, feed, log_date, raw, fields`` of usage lines.

    The path gives host, process, feed and the day (the file name); ``raw``
    loses one trailing carriage return; ``fields`` are the CSV fields. Every
    line occurrence is kept.
    """
    # The path is split once per line (behind a generator, so filters on
    # host, process, feed or day read the split instead of repeating it).
    # ``fields`` is an ordinary projection, pruned by queries that do not read
    # it; those that only need the field count or the start time read ``raw``.
    split = with_columns_once(lines.select("path", strip_one_cr(F.col("raw")).alias("raw")),
                              {"_components": path_components(F.col("path"), root)})
    parts = area_parts(F.col("path"), "collector", root, components=F.col("_components"))
    return (split.select(parts["host"].alias("host"), parts["process"].alias("process"),
                         parts["feed"].alias("feed"), parts["log_date"].alias("log_date"), "raw", "path")
            .withColumn("fields", split_csv_fields(F.col("raw"))))


def scan_providers(registry: DataFrame) -> DataFrame:
    """``line_no, provider_name, parsed`` of registry lines (JSON Lines).

    ``provider_name`` is the key's string value as stored, and null where there
    is none; ``parsed`` is false for a line that is not valid JSON.
    """
    # As the only element of an array, text behind the value is an error too.
    whole = F.try_parse_json(F.concat(F.lit("["), F.col("raw"), F.lit("]")))
    name = F.try_variant_get("value", "$.provider_name", "variant")
    return (registry
            .select("line_no", F.try_variant_get(whole, "$[0]", "variant").alias("value"),
                    F.try_variant_get(whole, "$[1]", "variant").isNull().alias("single"))
            .select("line_no",
                    F.when(F.col("single") & (F.schema_of_variant(name) == "STRING"),
                           F.try_variant_get("value", "$.provider_name", "string")).alias("provider_name"),
                    (F.col("value").isNotNull() & F.col("single")).alias("parsed")))


def read_provider_registry(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, raw`` of a JSON Lines registry file (line numbers from 1)."""
    lines = spark.read.option("lineSep", "\n").text(path)
    numbered = lines.withColumn("_id", F.monotonically_increasing_id())
    from pyspark.sql.window import Window  # small config file: one ordered pass is fine
    return numbered.select(F.row_number().over(Window.orderBy("_id")).cast("int").alias("line_no"),
                           F.col("value").alias("raw"))


def read_region_rules(spark: SparkSession, path: str) -> DataFrame:
    """``group_no, type, consolidation, regions`` of a region rules JSON file."""
    doc = spark.read.schema(REGION_RULES_FILE).option("multiLine", "true").json(path)
    return (doc.select(F.posexplode("regions").alias("pos", "g"))
            .select((F.col("pos") + 1).cast("int").alias("group_no"), "g.type", "g.consolidation", "g.regions"))


def scan_region_rules(rules: DataFrame) -> DataFrame:
    """One row per region entry: ``group_no, entry_no, type, consolidation, name,
    date_text, go_live``; ``go_live`` is the strict ``yyyy-MM-dd`` date or null."""
    return (rules
            .select("group_no", "type", "consolidation", F.posexplode("regions").alias("pos", "r"))
            .select("group_no", (F.col("pos") + 1).cast("int").alias("entry_no"), "type", "consolidation",
                    F.col("r.name").alias("name"), F.col("r.date").alias("date_text"))
            .withColumn("go_live", parse_date_strict(F.col("date_text"), "yyyy-MM-dd")))


def read_recipient_groups(spark: SparkSession, path: str) -> DataFrame:
    """``position, name, description, members`` of a distribution group file."""
    doc = spark.read.schema(RECIPIENT_GROUPS_FILE).option("multiLine", "true").json(path)
    return (doc.select(F.posexplode("groups").alias("pos", "g"))
            .select((F.col("pos") + 1).cast(IntegerType()).alias("position"),
                    "g.name", "g.description", "g.members"))


def scan_recipient_groups(groups: DataFrame) -> DataFrame:
    """One row per group member (``member_no`` from 1); an empty or null list
    gives one row with null ``member_no`` and ``member``."""
    return (groups
            .select("position", "name", "description", F.posexplode_outer("members").alias("pos", "member"))
            .select("position", "name", "description",
                    (F.col("pos") + 1).cast("int").alias("member_no"), "member"))
