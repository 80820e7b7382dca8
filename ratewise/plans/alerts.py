"""Findings of all audits, their digests and the alert outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.messages import PUBLISHED
from ratewise.functions.periods import as_utc_timestamp
from ratewise.operators import alerts as A
from ratewise.plans import coverage, deliveries, joblogs
from ratewise.session import warehouse_location
from ratewise.sinks.stores import replace_run
from ratewise.sources.records import scan_recipient_groups as explode_members
from ratewise.sources.tables import read_table


def union_findings(spark: SparkSession, tables_dir: str, hourly_as_of=coverage.HOURLY_AS_OF,
                   delivery_as_of=deliveries.DELIVERY_AS_OF, job_log_as_of=joblogs.JOB_LOG_AS_OF) -> DataFrame:
    """Findings of the hourly coverage, delivery and job-log audits."""
    return A.union_findings(coverage.audit_hourly_coverage(spark, tables_dir, hourly_as_of),
                            deliveries.delivery_findings(spark, tables_dir, delivery_as_of),
                            joblogs.audit_job_logs(spark, tables_dir, job_log_as_of))


def finding_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of the hourly coverage and delivery findings."""
    findings = A.union_findings(coverage.audit_hourly_coverage(spark, tables_dir),
                                deliveries.delivery_findings(spark, tables_dir))
    return A.finding_messages(findings, PUBLISHED)


def findings_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One digest per audit, host and scope."""
    return A.findings_digest(union_findings(spark, tables_dir))


def scan_recipient_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distribution group member."""
    return explode_members(read_table(spark, tables_dir, "recipient_groups"))


def resolve_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current members of each distribution group name."""
    return A.resolve_recipients(read_table(spark, tables_dir, "recipient_groups"))


def alert_outbox(spark: SparkSession, tables_dir: str, outbox: str | None = None, run_date=None) -> DataFrame:
    """Addressed alerts of all digests, as stored in the table ``outbox``.

    They replace those of an earlier run of the same date (by default that of
    the delivery audit). The table defaults to the session's warehouse folder.
    """
    alerts = A.alert_outbox(findings_digest(spark, tables_dir),
                            A.resolve_recipients(read_table(spark, tables_dir, "recipient_groups")))
    run_day = run_date or as_utc_timestamp(deliveries.DELIVERY_AS_OF).date()
    return replace_run(alerts, outbox or warehouse_location(spark, "outbox"), run_day)


def daily_audit_run(spark: SparkSession, tables_dir: str, run_date=None, hourly_as_of=coverage.HOURLY_AS_OF,
                    delivery_as_of=deliveries.DELIVERY_AS_OF, job_log_as_of=joblogs.JOB_LOG_AS_OF,
                    findings_table: str | None = None, outbox_table: str | None = None,
                    store: str | None = None) -> DataFrame:
    """Run the three audits, store findings and alerts, collect deliveries.

    Findings go to ``findings_table`` partitioned by run date and audit (a
    rerun of the date replaces them, also by nothing); alerts are computed from the stored
    findings, so the audits run once, and replace the run date's outbox rows.
    Returns findings and hosts per audit and kind. Tables default to the
    session's warehouse folder.
    """
    run_day = run_date or as_utc_timestamp(delivery_as_of).date()
    findings_table = findings_table or warehouse_location(spark, "findings")
    outbox_table = outbox_table or warehouse_location(spark, "outbox")

    findings = union_findings(spark, tables_dir, hourly_as_of, delivery_as_of, job_log_as_of)
    stored = replace_run(findings, findings_table, run_day, ("audit",))

    alerts = A.alert_outbox(A.findings_digest(stored),
                            A.resolve_recipients(read_table(spark, tables_dir, "recipient_groups")))
    replace_run(alerts, outbox_table, run_day)

    deliveries.collect_deliveries(spark, tables_dir, delivery_as_of, store=store)

    return (stored.groupBy("audit", "kind")
            .agg(F.count(F.lit(1)).alias("n_findings"), F.countDistinct("host").alias("n_hosts")))
