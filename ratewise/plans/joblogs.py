"""Job-log audit jobs over the job files, logs and listings of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators import joblogs as J
from ratewise.sources import jobs as S
from ratewise.sources.tables import read_table

JOB_LOG_AS_OF = "2024-01-31T15:00:00Z"


def _definitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.scan_job_definitions(read_table(spark, tables_dir, "job_definitions"))


def scan_job_definitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job entries of every well-formed job file."""
    return _definitions(spark, tables_dir)


def active_jobs(spark: SparkSession, tables_dir: str, namespace: str | None = J.JOB_NAMESPACE) -> DataFrame:
    """Jobs each host should be running."""
    return J.active_jobs(_definitions(spark, tables_dir), namespace)


def scan_job_log_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of every well-formed job log."""
    return S.scan_job_log_messages(read_table(spark, tables_dir, "job_logs"))


def job_error_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error messages of all well-formed job logs."""
    return J.job_error_messages(S.scan_job_log_messages(read_table(spark, tables_dir, "job_logs")))


def latest_log_per_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest XML log of each job log directory."""
    return J.latest_log_per_job(read_table(spark, tables_dir, "file_inventory"))


def stale_jobs(spark: SparkSession, tables_dir: str, as_of=JOB_LOG_AS_OF,
               max_age: float = J.MAX_AGE_SECONDS) -> DataFrame:
    """Active jobs whose newest log is older than ``max_age`` seconds."""
    inventory = read_table(spark, tables_dir, "file_inventory")
    return J.stale_jobs(J.active_jobs(_definitions(spark, tables_dir)), J.latest_log_per_job(inventory),
                        as_of, max_age)


def malformed_xml_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job files and logs that are not well-formed XML."""
    return J.malformed_xml_documents(read_table(spark, tables_dir, "job_definitions"),
                                     read_table(spark, tables_dir, "job_logs"))


def jobs_without_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active jobs with no log directory or no XML log in it."""
    return J.jobs_without_logs(J.active_jobs(_definitions(spark, tables_dir)),
                               read_table(spark, tables_dir, "file_inventory"))


def daily_job_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logs, malformed logs and error messages per job and day."""
    return J.daily_job_errors(read_table(spark, tables_dir, "job_logs"),
                              read_table(spark, tables_dir, "file_inventory"))


def audit_job_logs(spark: SparkSession, tables_dir: str, as_of=JOB_LOG_AS_OF,
                   max_age: float = J.MAX_AGE_SECONDS, namespace: str | None = J.JOB_NAMESPACE) -> DataFrame:
    """Job-log findings for every active job of every host."""
    return J.audit_job_logs(read_table(spark, tables_dir, "job_definitions"),
                            read_table(spark, tables_dir, "job_logs"),
                            read_table(spark, tables_dir, "file_inventory"), as_of, max_age, namespace)


def recurring_job_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job errors by pattern, with the jobs and hosts they hit and since when."""
    return J.recurring_errors(job_error_messages(spark, tables_dir), read_table(spark, tables_dir, "file_inventory"))
