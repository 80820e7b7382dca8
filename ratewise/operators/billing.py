"""Month-end billing extract and its building blocks.

Inputs are the rating database tables: ``usage_summary`` (rated usage per
account, rate and usage range), ``usage_detail`` (rated detail lines of
records ``detail_uid``), ``detail_idents`` (identifier values of detail lines)
and ``ident_names`` (the identifier dictionary).

Plan shape of the extract, per billing period and account:

* rate totals and the usage span come from summary rows only (joined totals
  would be inflated by the many-to-many summary/detail match);
* summary rows are reduced to their distinct match keys before they meet the
  detail table, and the detail side to the highest matched line per record;
* identifiers are packed only for the detail lines that survive (they are joined
  before the aggregation), with the small dictionary broadcast by the planner
  when its measured size allows.

Every grouping is a hash aggregate with a map-side partial step; the only
collected lists are per account rate totals and per line identifiers, both
bounded by the number of rates or identifier names.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.periods import hour_steps
from ratewise.functions.text import decimal_text, quoted

PERIOD_KEYS = ["year", "period"]
ACCOUNT_KEYS = ["year", "period", "account_code"]
MATCH_KEYS = ["account_code", "rate_code", "accounting_start", "accounting_end",
              "usage_start_date", "usage_end_date"]
LINE_KEYS = ["detail_uid", "detail_line"]

SUMMARY_COLUMNS = ["load_id", "year", "period", "account_code", "usage_start", "usage_end", "rate_code",
                   "resource_units", "rate_value", "money_value", "accounting_start", "accounting_end",
                   "rate_table"]

EXTRACT_COLUMNS = ["year", "period", "account_code", "usage_start_date", "usage_end_date", "detail_line",
                   "num_rus", "rus", "num_identifiers", "identifiers"]


def _ordered_join(entries: Column, *order: Column, sep: str = ",") -> Column:
    """Aggregate: ``entries`` joined by ``sep`` in ``order`` (nulls first); null
    entries are skipped, and a group with no entry left gives null (entries
    are never empty, so an empty join means none was left)."""
    packed = F.sort_array(F.collect_list(F.struct(*order, entries.alias("entry"))))
    return F.nullif(F.array_join(F.transform(packed, lambda x: x["entry"]), sep), F.lit(""))


# ---------------------------------------------------------------- normalizing

def normalize_summary(summary: DataFrame) -> DataFrame:
    """Summary rows with trailing blanks removed from the fixed-width texts."""
    return summary.select(*SUMMARY_COLUMNS).withColumns({
        "account_code": F.rtrim("account_code"),
        "rate_code": F.rtrim("rate_code"),
        "rate_table": F.rtrim("rate_table"),
    })


def normalize_detail(detail: DataFrame) -> DataFrame:
    """Detail rows with trimmed account and rate codes."""
    return detail.withColumns({"account_code": F.rtrim("account_code"), "rate_code": F.rtrim("rate_code")})


def select_billing_period(summary: DataFrame, year: int, period: int) -> DataFrame:
    """Summary rows of one billing period, repeats kept, texts right-trimmed.

    The filter is on stored columns with literals, so it reaches the Parquet
    scan as a pushed predicate.
    """
    return normalize_summary(summary.where((F.col("year") == year) & (F.col("period") == period)))


def with_match_keys(df: DataFrame) -> DataFrame:
    """Add the dates of usage start and end, which the summary/detail match uses."""
    return df.withColumns({"usage_start_date": F.to_date("usage_start"),
                           "usage_end_date": F.to_date("usage_end")})


def matchable_detail(detail: DataFrame) -> DataFrame:
    """Detail rows with trimmed codes and match keys, as a stored table of them has them already."""
    if set(MATCH_KEYS) <= set(detail.columns):
        return detail
    return with_match_keys(normalize_detail(detail))


# ---------------------------------------------------------------- summary side

def span_bounds() -> tuple[Column, Column]:
    """Aggregates: earliest usage start and latest usage end."""
    return F.min("usage_start").alias("usage_start"), F.max("usage_end").alias("usage_end")


def rate_totals(summary: DataFrame, *more: Column) -> DataFrame:
    """Units, money and unweighted mean rate per period, account, rate and table.

    Sums are exact decimals of the non-null values; the mean is the exact sum
    over the count of non-null rates, rounded half up to 8 decimals. ``more``
    aggregates may follow.
    """
    mean = F.round(F.sum("rate_value") / F.count("rate_value"), 8).cast("decimal(18,8)")
    return (summary
            .groupBy(*ACCOUNT_KEYS, "rate_code", "rate_table")
            .agg(F.sum("resource_units").cast("decimal(28,8)").alias("resource_units"),
                 F.sum("money_value").cast("decimal(28,4)").alias("money_value"),
                 mean.alias("rate_value"),
                 F.count(F.lit(1)).alias("n_rows"), *more))


def rate_entry() -> Column:
    """``code,units,rate,money`` of one rate total; null if any part is null."""
    return F.concat(F.col("rate_code"), F.lit(","), decimal_text(F.col("resource_units"), 8), F.lit(","),
                    decimal_text(F.col("rate_value"), 8), F.lit(","), decimal_text(F.col("money_value"), 2))


def pack_rates(totals: DataFrame, *more: Column) -> DataFrame:
    """Per period and account: ``num_rus`` rate totals and their packed text
    ``rus``, ordered by rate code then rate table; null entries are counted but
    left out of the text. ``more`` aggregates may follow."""
    return (totals
            .groupBy(*ACCOUNT_KEYS)
            .agg(F.count(F.lit(1)).alias("num_rus"),
                 _ordered_join(rate_entry(), F.col("rate_code"), F.col("rate_table")).alias("rus"), *more))


def usage_span(summary: DataFrame) -> DataFrame:
    """Earliest usage start and latest usage end per period and account."""
    return summary.groupBy(*ACCOUNT_KEYS).agg(*span_bounds())


def period_control_totals(summary: DataFrame) -> DataFrame:
    """Rows, accounts, units, money, null money and late rows per period."""
    return (normalize_summary(summary)
            .groupBy(*PERIOD_KEYS)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("account_code").alias("n_accounts"),
                 F.sum("resource_units").cast("decimal(28,8)").alias("resource_units"),
                 F.sum("money_value").cast("decimal(28,4)").alias("money_value"),
                 F.count_if(F.col("money_value").isNull()).alias("n_null_money"),
                 F.count_if(F.to_date("usage_start") < F.col("accounting_start")).alias("n_late")))


def hourly_spine(summary: DataFrame) -> DataFrame:
    """One row per hour a summary row's usage range covers (start kept, one
    hour steps while not past the end); empty or reversed ranges give none."""
    return (summary
            .select("load_id", F.rtrim("account_code").alias("account_code"),
                    F.rtrim("rate_code").alias("rate_code"), "usage_start", "usage_end",
                    F.explode(hour_steps(F.col("usage_start"), F.col("usage_end"))).alias("hour_ts")))


# ---------------------------------------------------------------- detail side

def match_summary_detail(summary: DataFrame, detail: DataFrame) -> DataFrame:
    """Left outer match of each summary row to the detail rows with equal
    trimmed account and rate, accounting range and usage dates (any load).

    Both inputs are raw tables; repeats on either side multiply the output,
    which is why totals are never taken from this join.
    """
    s = with_match_keys(normalize_summary(summary))
    d = (matchable_detail(detail)
         .select(*MATCH_KEYS, F.col("load_id").alias("detail_load_id"), "detail_uid", "detail_line",
                 F.col("usage_start").alias("detail_usage_start"),
                 F.col("resource_units").alias("detail_units"), F.col("money_value").alias("detail_money")))
    return (s.join(d, MATCH_KEYS, "left")
            .select("year", "period", "load_id", "account_code", "rate_code", "rate_table", "usage_start",
                    "usage_end", "resource_units", "money_value", "detail_load_id", "detail_uid",
                    "detail_line", "detail_usage_start", "detail_units", "detail_money"))


def last_detail_line(summary: DataFrame, detail: DataFrame) -> DataFrame:
    """Highest matched detail line per period, trimmed account and record.

    ``summary`` must be normalized (trimmed). The summary side is reduced to
    its distinct match keys first, so repeated summary rows do not fan out. Its
    range of accounting months is pushed into the scan of ``detail``.
    """
    first, last = (summary.agg(f("accounting_start")).scalar() for f in (F.min, F.max))
    detail = detail.where(F.col("accounting_start").between(first, last))
    keys = with_match_keys(summary).select(*PERIOD_KEYS, *MATCH_KEYS).distinct()
    lines = matchable_detail(detail).select(*MATCH_KEYS, *LINE_KEYS)
    return (keys.join(lines, MATCH_KEYS, "inner")
            .groupBy(*ACCOUNT_KEYS, "detail_uid")
            .agg(F.max("detail_line").alias("detail_line")))


def resolve_identifiers(idents: DataFrame, names: DataFrame) -> DataFrame:
    """Identifier values with their dictionary names; unnamed numbers dropped,
    names and values right-trimmed, case kept."""
    named = names.select("ident_number", F.rtrim("ident_name").alias("ident_name"))
    return (idents.join(named, "ident_number", "inner")
            .select("load_id", "detail_uid", "detail_line", "ident_number", "ident_name",
                    F.rtrim("ident_value").alias("ident_value")))


def pack_identifiers(resolved: DataFrame, exclude: tuple[str, ...] = ("ACCOUNT_CODE",),
                     by: list[str] | None = None) -> DataFrame:
    """Per load and detail line (or the columns ``by``): count and packed text
    ``name,"value"`` of the identifiers not named in ``exclude`` (exact
    names), in order of number then value. Null values are counted but left
    out of the text."""
    kept = resolved.where(~F.col("ident_name").isin(list(exclude))) if exclude else resolved
    entry = F.concat(F.col("ident_name"), F.lit(","), quoted(F.col("ident_value")))
    return (kept.groupBy(*(by or ["load_id", *LINE_KEYS]))
            .agg(F.count(F.lit(1)).alias("num_identifiers"),
                 _ordered_join(entry, F.col("ident_number"), F.col("ident_value")).alias("identifiers")))


def detail_money_by_region(detail: DataFrame, idents: DataFrame, names: DataFrame,
                           ident_name: str = "REGION") -> DataFrame:
    """Detail money and line count per accounting month and region value.

    A detail row carries each distinct non-null value of its ``ident_name``
    identifier (same load, record and line) and counts once per value.
    """
    regions = (resolve_identifiers(idents, names)
               .where((F.col("ident_name") == ident_name) & F.col("ident_value").isNotNull())
               .select("load_id", *LINE_KEYS, F.col("ident_value").alias("region"))
               .distinct())
    return (detail.select("load_id", *LINE_KEYS, "accounting_start", "money_value")
            .join(regions, ["load_id", *LINE_KEYS], "inner")
            .groupBy("accounting_start", "region")
            .agg(F.sum("money_value").cast("decimal(28,4)").alias("money_value"),
                 F.count(F.lit(1)).alias("n_lines")))


def duplicate_detail_lines(detail: DataFrame) -> DataFrame:
    """Detail lines stored under two or more loads, with the loads and the
    trimmed account codes involved (ascending, without repeats)."""
    return (detail.groupBy(*LINE_KEYS)
            .agg(F.countDistinct("load_id").alias("n_loads"),
                 F.sort_array(F.collect_set("load_id")).alias("load_ids"),
                 F.sort_array(F.collect_set(F.rtrim("account_code"))).alias("accounts"))
            .where(F.col("n_loads") >= 2))


def summary_detail_reconciliation(summary: DataFrame, detail: DataFrame) -> DataFrame:
    """Summary against detail units and money per accounting month, account
    and rate code (full outer); differences are null when a side is missing."""
    keys = ["accounting_start", "account_code", "rate_code"]

    def side(df: DataFrame, prefix: str) -> DataFrame:
        return (df.select("accounting_start", F.rtrim("account_code").alias("account_code"),
                          F.rtrim("rate_code").alias("rate_code"), "resource_units", "money_value")
                .groupBy(*keys)
                .agg(F.sum("resource_units").cast("decimal(28,8)").alias(f"{prefix}_units"),
                     F.sum("money_value").cast("decimal(28,4)").alias(f"{prefix}_money")))

    joined = side(summary, "summary").join(side(detail, "detail"), keys, "full_outer")
    return joined.select(
        *keys, "summary_units", "detail_units",
        (F.col("summary_units") - F.col("detail_units")).cast("decimal(29,8)").alias("units_diff"),
        "summary_money", "detail_money",
        (F.col("summary_money") - F.col("detail_money")).cast("decimal(29,4)").alias("money_diff"))


# ---------------------------------------------------------------- the extract

def extract_core(summary: DataFrame, detail: DataFrame, idents: DataFrame, names: DataFrame) -> DataFrame:
    """Unformatted extract rows of the billing periods present in ``summary``.

    ``summary`` is normalized and already restricted to the wanted periods.
    One row per account, detail record and identifier group of the record's
    highest matched line; ``account_code`` is not yet quoted.
    """
    totals = pack_rates(rate_totals(summary, *span_bounds()), *span_bounds())
    # The last lines meet the identifiers in one join and are packed per
    # account, line and load, so the detail table is read once; the join's
    # partitioning on the line keys already clusters the packing groups.
    last = last_detail_line(summary, detail)
    matched = last.join(resolve_identifiers(idents, names), LINE_KEYS, "inner")
    groups = pack_identifiers(matched, by=[*ACCOUNT_KEYS, *LINE_KEYS, "load_id"])
    return (groups.join(totals, ACCOUNT_KEYS, "inner")
            .select("year", "period", "account_code",
                    F.to_date("usage_start").alias("usage_start_date"),
                    F.to_date("usage_end").alias("usage_end_date"),
                    "detail_line", "num_rus", "rus", "num_identifiers", "identifiers"))


def format_extract(core: DataFrame, pattern: str | None = None) -> DataFrame:
    """Quote the account code and keep rows whose identifiers are ``LIKE``
    ``pattern`` (case-sensitive; no pattern keeps all)."""
    rows = core if pattern is None else core.where(F.col("identifiers").like(pattern))
    return rows.withColumn("account_code", quoted(F.col("account_code"))).select(*EXTRACT_COLUMNS)


def billing_extract_rows(summary: DataFrame, detail: DataFrame, idents: DataFrame, names: DataFrame,
                         pattern: str | None = None) -> DataFrame:
    """Formatted extract rows for the (normalized) summary rows given."""
    return format_extract(extract_core(summary, detail, idents, names), pattern)


def accounts_without_detail(summary: DataFrame, detail: DataFrame, idents: DataFrame,
                            names: DataFrame) -> DataFrame:
    """Accounts of ``summary`` (normalized) that the extract drops, and why.

    An account has extract rows exactly when one of its highest matched lines
    keeps an identifier after ``ACCOUNT_CODE`` is left out, so the check needs
    neither the rate packing nor the full extract.
    """
    accounts = (summary.groupBy(*ACCOUNT_KEYS)
                .agg(F.count(F.lit(1)).alias("n_summary_rows"),
                     F.sum("money_value").cast("decimal(28,4)").alias("money_value")))
    # One pass over the last lines: each meets its kept identifiers (a few per
    # line) and the account learns whether any line kept one.
    kept_idents = (resolve_identifiers(idents, names).where(F.col("ident_name") != "ACCOUNT_CODE")
                   .select(*LINE_KEYS, F.lit(True).alias("_named")))
    status = (last_detail_line(summary, detail).join(kept_idents, LINE_KEYS, "left")
              .groupBy(*ACCOUNT_KEYS).agg(F.max(F.coalesce("_named", F.lit(False))).alias("_kept")))
    return (accounts.join(status, ACCOUNT_KEYS, "left")
            .where(~F.coalesce(F.col("_kept"), F.lit(False)))
            .select(*ACCOUNT_KEYS,
                    F.when(F.col("_kept").isNull(), F.lit("no_detail")).otherwise(F.lit("no_identifiers"))
                    .alias("reason"),
                    "n_summary_rows", "money_value"))


def account_outcomes(summary: DataFrame, core: DataFrame, dropped: DataFrame, pattern: str) -> DataFrame:
    """What the extract makes of every account of ``summary`` (normalized).

    ``core`` holds the unformatted extract rows and ``dropped`` the accounts
    without any. ``outcome`` is ``extracted``, ``filtered`` (no row is ``LIKE``
    ``pattern``) or the reason in ``dropped``. Money comes from the summary
    rows, once each.
    """
    accounts = summary.groupBy(*ACCOUNT_KEYS).agg(F.sum("money_value").cast("decimal(28,4)").alias("money_value"))
    rows = core.groupBy(*ACCOUNT_KEYS).agg(F.count_if(F.col("identifiers").like(pattern)).alias("n_extract_rows"))
    outcome = (F.when(F.col("n_extract_rows") > 0, "extracted").when(F.col("n_extract_rows") == 0, "filtered")
               .otherwise(F.coalesce("reason", F.lit("no_detail"))))
    return (accounts.join(rows, ACCOUNT_KEYS, "left").join(dropped.select(*ACCOUNT_KEYS, "reason"), ACCOUNT_KEYS, "left")
            .select(*ACCOUNT_KEYS, outcome.alias("outcome"),
                    F.coalesce("n_extract_rows", F.lit(0).cast("bigint")).alias("n_extract_rows"), "money_value"))


def account_period_change(summary: DataFrame) -> DataFrame:
    """Units and money per billing period, account and rate code beside those
    of the previous calendar month, for every period present in ``summary``.

    A pair billed last month but not this month shows with this month's
    values at zero; a pair new this month shows last month's at zero. Both
    sides are aggregated before the join, so the join sees one row per
    period, account and rate code, however many summary rows an account has.
    """
    month = (F.col("year") * 12 + F.col("period") - 1).alias("month")
    totals = (summary.groupBy(month, "account_code", "rate_code")
              .agg(F.sum("resource_units").cast("decimal(28,8)").alias("resource_units"),
                   F.sum("money_value").cast("decimal(28,4)").alias("money_value"))
              .withColumn("_current", F.lit(True)))
    previous = totals.select((F.col("month") + 1).alias("month"), "account_code", "rate_code",
                             F.col("resource_units").alias("previous_units"),
                             F.col("money_value").alias("previous_money"), F.lit(True).alias("_previous"))
    keys = ["month", "account_code", "rate_code"]
    months = totals.select("month").distinct()
    joined = totals.join(previous, keys, "full_outer").join(months, "month", "left_semi")

    def side(flag: str, value: str, zero: str) -> Column:
        return F.when(F.col(flag).isNull(), F.lit(0).cast(zero)).otherwise(F.col(value))

    units = side("_current", "resource_units", "decimal(28,8)")
    money = side("_current", "money_value", "decimal(28,4)")
    prev_units = side("_previous", "previous_units", "decimal(28,8)")
    prev_money = side("_previous", "previous_money", "decimal(28,4)")
    return joined.select(
        F.floor(F.col("month") / 12).cast("int").alias("year"), (F.col("month") % 12 + 1).cast("int").alias("period"),
        "account_code", "rate_code", units.alias("resource_units"), money.alias("money_value"),
        prev_units.alias("previous_units"), prev_money.alias("previous_money"),
        (units - prev_units).cast("decimal(29,8)").alias("units_change"),
        (money - prev_money).cast("decimal(29,4)").alias("money_change"))


# ---------------------------------------------------------------- period checks

def allocate_shared_charges(summary: DataFrame, shared_account: str) -> DataFrame:
    """``rate_code, account_code, own_money, allocated_money`` of one period's summary rows.

    Per rate code, the shared account's money is divided among the other
    accounts with positive money, in proportion to it. Shares are rounded down
    to four decimals. The ten-thousandths left over go to the largest cut-off
    remainders, of equal ones to the first account codes, so nothing is lost.
    """
    own = (summary.groupBy("rate_code", "account_code")
           .agg(F.coalesce(F.sum("money_value"), F.lit(0)).cast("decimal(28,4)").alias("own_money")))
    unit = (F.col("own_money") * 10_000).cast("decimal(19,0)")
    is_shared = F.col("account_code") == shared_account
    per_rate = own.groupBy("rate_code").agg(
        F.coalesce(F.sum(F.when(is_shared & (unit > 0), unit)), F.lit(0)).cast("decimal(19,0)").alias("shared"),
        F.coalesce(F.sum(F.when(~is_shared & (unit > 0), unit)), F.lit(0)).cast("decimal(19,0)").alias("total"))
    takes = ~is_shared & (unit > 0) & (F.col("shared") > 0)
    rows = (own.join(per_rate, "rate_code").withColumn("takes", takes)
            .withColumn("product", F.when(F.col("takes"), F.col("shared") * unit))
            .withColumn("share", F.expr("product div total")).withColumn("cut", F.expr("product % total")))
    by_rate = Window.partitionBy("rate_code")
    left_over = F.col("shared") - F.sum("share").over(by_rate)
    turn = F.row_number().over(by_rate.orderBy(F.desc_nulls_last("cut"), "account_code"))
    units = (F.when(F.col("takes"), F.col("share") + (turn <= left_over).cast("int"))
             .when(is_shared & (F.col("total") > 0), -F.col("shared")).otherwise(0))
    return rows.select("rate_code", "account_code", "own_money",
                       (units.cast("decimal(24,0)") / 10_000).cast("decimal(28,4)").alias("allocated_money"))


def audit_billing_period(summary: DataFrame) -> DataFrame:
    """Doubtful charges of one period's summary rows, one row per charge and kind.

    Kinds: ``repeated_charge`` (equal rows), ``missing_price`` (no rate or
    money), ``wrong_money`` (a ten-thousandth or more beside units times rate) and
    ``split_account`` (codes that differ only in the case of A to Z).
    """
    charges = summary.groupBy(*summary.columns).agg(F.count("*").alias("n_rows"))
    difference = F.abs(F.col("money_value") - F.col("resource_units") * F.col("rate_value"))
    kinds = F.array_compact(F.array(
        F.when(F.col("n_rows") > 1, "repeated_charge"),
        F.when(F.col("rate_value").isNull() | F.col("money_value").isNull(), "missing_price"),
        F.when(difference >= F.lit("0.0001").cast("decimal(5,4)"), "wrong_money")))
    money = F.col("money_value").cast("decimal(28,4)").alias("money_value")
    found = charges.select(F.explode(kinds).alias("kind"), "account_code", "load_id", "rate_code", "usage_start", "n_rows", money)
    folded = F.translate("account_code", string.ascii_uppercase, string.ascii_lowercase)
    accounts = (summary.groupBy("account_code").agg(F.count("*").alias("n_rows"), F.sum("money_value").alias("money_value"))
                .withColumn("spellings", F.count("*").over(Window.partitionBy(folded))).where("spellings > 1"))
    split = accounts.select(F.lit("split_account").alias("kind"), "account_code", "n_rows", money)
    return found.unionByName(split, allowMissingColumns=True)


def current_detail(detail: DataFrame) -> DataFrame:
    """The row of the latest load for each detail line, all values from that one row."""
    newest = F.max_by(F.struct(*detail.columns), "load_id").alias("newest")
    return detail.groupBy("detail_uid", "detail_line").agg(newest).select("newest.*")
