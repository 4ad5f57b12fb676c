"""Shared parameters and helpers for the predefined queries, covering the March 2024 close and the following April."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerwright.operators.audit import audit_accounts
from ledgerwright.plans.outputs import Outputs
from ledgerwright.settings import AuditRun, ReportSettings
from ledgerwright.sources.extracts import Ledger
from ledgerwright.sources.workspace import materialize, make_unique_path

MARCH_RUN = AuditRun(date(2024, 3, 31))
APRIL_RUN = AuditRun(date(2024, 4, 30))
END_OF_APRIL = datetime(2024, 5, 1)
SETTINGS = ReportSettings(
    reviewer="reviewer@example.com", cc=(" cc@example.com ", "", None)
)
SEED = 7


def create_outputs(spark: SparkSession, job_name: str) -> Outputs:
    """Return output tables under a folder unique to this run."""
    return Outputs(spark, make_unique_path(spark, job_name))


def build_march_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the March issues as a lazy DataFrame, for queries that read them once."""
    return audit_accounts(Ledger.read(spark, data_dir), MARCH_RUN)


def materialize_march_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the March issues, for queries that read them multiple times."""
    return materialize(build_march_issues(spark, data_dir), "issues")
