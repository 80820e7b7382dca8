"""Billing jobs over the rating tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.periods import month_bounds, previous_period
from ratewise.operators import billing as B
from ratewise.session import warehouse_location
from ratewise.sinks.delimited import export_lines, write_text_file
from ratewise.sinks.stores import materialize, replace_run
from ratewise.sources.tables import read_table

MONTH_END = "2024-01-31"
EXPORT_ORDER = ["year", "period", "account_code", "usage_start_date", "usage_end_date", "detail_line",
                "identifiers"]


def _tables(spark: SparkSession, tables_dir: str, detail_table: str | None = None):
    detail = spark.table(detail_table) if detail_table else read_table(spark, tables_dir, "usage_detail")
    return (read_table(spark, tables_dir, "usage_summary"), detail,
            read_table(spark, tables_dir, "detail_idents"), read_table(spark, tables_dir, "ident_names"))


def period_summary(spark: SparkSession, tables_dir: str, as_of=MONTH_END) -> DataFrame:
    year, period = previous_period(as_of)
    return B.select_billing_period(read_table(spark, tables_dir, "usage_summary"), year, period)


def select_billing_period(spark: SparkSession, tables_dir: str, as_of=MONTH_END) -> DataFrame:
    """Summary rows of the period before as_of's month, texts right-trimmed."""
    return period_summary(spark, tables_dir, as_of)


def rate_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, money and mean rate per period, account, rate code and table."""
    return B.rate_totals(B.normalize_summary(read_table(spark, tables_dir, "usage_summary")))


def usage_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest usage start and latest usage end per period and account."""
    return B.usage_span(B.normalize_summary(read_table(spark, tables_dir, "usage_summary")))


def pack_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and packed text of the rate totals per period and account."""
    return B.pack_rates(B.rate_totals(B.normalize_summary(read_table(spark, tables_dir, "usage_summary"))))


def match_summary_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left outer match of every summary row to its detail rows."""
    return B.match_summary_detail(read_table(spark, tables_dir, "usage_summary"),
                                  read_table(spark, tables_dir, "usage_detail"))


def last_detail_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest matched detail line per period, account and detail record."""
    return B.last_detail_line(B.normalize_summary(read_table(spark, tables_dir, "usage_summary")),
                              read_table(spark, tables_dir, "usage_detail"))


def resolve_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifier values with their dictionary names."""
    return B.resolve_identifiers(read_table(spark, tables_dir, "detail_idents"),
                                 read_table(spark, tables_dir, "ident_names"))


def pack_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and packed text of the named identifiers per detail line and load."""
    return B.pack_identifiers(B.resolve_identifiers(read_table(spark, tables_dir, "detail_idents"),
                                                    read_table(spark, tables_dir, "ident_names")))


def _export_location(spark: SparkSession, as_of) -> str:
    year, period = previous_period(as_of)
    return warehouse_location(spark, f"extract-{year}-{period:02}.csv")


def _extract_rows(spark: SparkSession, tables_dir: str, as_of, pattern: str | None, detail_table: str | None = None) -> DataFrame:
    summary, detail, idents, names = _tables(spark, tables_dir, detail_table)
    return B.billing_extract_rows(B.select_billing_period(summary, *previous_period(as_of)), detail, idents, names, pattern)


def billing_extract(spark: SparkSession, tables_dir: str, as_of=MONTH_END, pattern: str | None = "%eu-prod%",
                    output_path: str | None = None, detail_table: str | None = None) -> DataFrame:
    """Month-end billing extract of the period before as_of's month.

    The rows are also written to ``output_path`` as the export file (overwriting
    it), ordered by period, account and usage dates. It defaults to the
    session's warehouse folder. ``detail_table`` names a table that
    ``ratewise.sinks.stores.write_detail_by_match`` wrote, to read instead of
    ``usage_detail`` without shuffling it.
    """
    rows = materialize(_extract_rows(spark, tables_dir, as_of, pattern, detail_table))
    write_text_file(spark, export_lines(rows, EXPORT_ORDER), output_path or _export_location(spark, as_of))
    return rows


def billing_extract_all_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extract of every billing period present, without identifier filter."""
    summary, detail, idents, names = _tables(spark, tables_dir)
    return B.billing_extract_rows(B.normalize_summary(summary), detail, idents, names, None)


def export_delimited(spark: SparkSession, tables_dir: str, as_of=MONTH_END, pattern: str | None = "%eu-prod%",
                     output_path: str | None = None) -> DataFrame:
    """``line_no, line`` of the month-end export file, which is written to
    ``output_path`` (default: in the session's warehouse folder)."""
    lines = export_lines(_extract_rows(spark, tables_dir, as_of, pattern), EXPORT_ORDER)
    write_text_file(spark, lines, output_path or _export_location(spark, as_of))
    return lines


def accounts_without_detail(spark: SparkSession, tables_dir: str, as_of=MONTH_END) -> DataFrame:
    """Accounts billed last month that the extract drops, with the reason."""
    summary, detail, idents, names = _tables(spark, tables_dir)
    year, period = previous_period(as_of)
    return B.accounts_without_detail(B.select_billing_period(summary, year, period), detail, idents, names)


def duplicate_detail_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail lines stored under more than one load."""
    return B.duplicate_detail_lines(read_table(spark, tables_dir, "usage_detail"))


def summary_detail_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary against detail units and money per month, account and rate."""
    return B.summary_detail_reconciliation(read_table(spark, tables_dir, "usage_summary"),
                                           read_table(spark, tables_dir, "usage_detail"))


def period_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Control totals per billing period."""
    return B.period_control_totals(read_table(spark, tables_dir, "usage_summary"))


def hourly_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours covered by every summary row's usage range."""
    return B.hourly_spine(read_table(spark, tables_dir, "usage_summary"))


def detail_money_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail money per accounting month and REGION identifier value."""
    _, detail, idents, names = _tables(spark, tables_dir)
    return B.detail_money_by_region(detail, idents, names)


def account_period_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and money per period, account and rate code against the previous
    calendar month, to flag month-over-month swings before extracting."""
    return B.account_period_change(B.normalize_summary(read_table(spark, tables_dir, "usage_summary")))


def month_end_run(spark: SparkSession, tables_dir: str, as_of=MONTH_END, pattern: str = "%eu-prod%",
                  export: str | None = None, accounts_table: str | None = None,
                  detail_table: str | None = None) -> DataFrame:
    """Scheduled month-end job: accounts and money per outcome of the extract.

    Writes the export file, and every account of the period with its outcome
    to ``accounts_table``. A rerun for the period replaces both. They default
    to the session's warehouse folder. ``detail_table`` is as in :func:`billing_extract`.
    """
    summary, detail, idents, names = _tables(spark, tables_dir, detail_table)
    year, period = previous_period(as_of)
    summary = B.select_billing_period(summary, year, period)
    core = materialize(B.extract_core(summary, detail, idents, names))
    write_text_file(spark, export_lines(B.format_extract(core, pattern), EXPORT_ORDER),
                    export or _export_location(spark, as_of))
    outcomes = B.account_outcomes(summary, core, B.accounts_without_detail(summary, detail, idents, names), pattern)
    stored = replace_run(outcomes, accounts_table or warehouse_location(spark, "account_outcomes"),
                         month_bounds(year, period)[1])
    return stored.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("n_accounts"), F.sum("n_extract_rows").alias("n_extract_rows"),
        F.sum("money_value").cast("decimal(28,4)").alias("money_value"))


def allocate_shared_charges(spark: SparkSession, tables_dir: str, as_of=MONTH_END,
                            shared_account: str = "SHARED_PLATFORM_OPS") -> DataFrame:
    """Last month's money of the shared account, charged back to the accounts that use the same rates."""
    return B.allocate_shared_charges(period_summary(spark, tables_dir, as_of), shared_account)


def audit_billing_period(spark: SparkSession, tables_dir: str, as_of=MONTH_END) -> DataFrame:
    """Last month's charges that were loaded twice, lack a price or don't add up, and split accounts."""
    return B.audit_billing_period(period_summary(spark, tables_dir, as_of))


def consolidate_detail_loads(spark: SparkSession, tables_dir: str, detail_table: str | None = None,
                             idents_table: str | None = None) -> DataFrame:
    """The current version of every detail line, with the number of its identifiers.

    The lines and the identifier rows of their loads replace two tables (default:
    in the session's warehouse folder), from which reloads can't multiply an extract.
    """
    keys = ["load_id", "detail_uid", "detail_line"]
    detail_table = detail_table or warehouse_location(spark, "current_detail")
    idents_table = idents_table or warehouse_location(spark, "current_idents")
    B.current_detail(read_table(spark, tables_dir, "usage_detail")).write.mode("overwrite").parquet(detail_table)
    current = spark.read.parquet(detail_table)
    (read_table(spark, tables_dir, "detail_idents").join(current.select(*keys), keys, "left_semi")
     .write.mode("overwrite").parquet(idents_table))
    counts = spark.read.parquet(idents_table).groupBy(*keys).agg(F.count("*").alias("n_identifiers"))
    return current.join(counts, keys, "left").select(
        "load_id", "detail_uid", "detail_line", "account_code", "usage_start", "usage_end", "rate_code", "resource_units",
        "money_value", "accounting_start", "accounting_end", F.coalesce("n_identifiers", F.lit(0)).cast("bigint").alias("n_identifiers"))
