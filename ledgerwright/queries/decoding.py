"""Queries that show raw values alongside their decoded forms, for validating the codes in a new extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ledgerwright.functions import accounts, dates, markup, statuses, text
from ledgerwright.operators.audit import distinct_headers
from ledgerwright.operators.repeats import one_row_per_key
from ledgerwright.operators.worklists import settings_to_profile, with_status_styles
from ledgerwright.queries.auditing import sold_line_accounts
from ledgerwright.queries.close import MARCH_RUN, SETTINGS, build_march_issues
from ledgerwright.queries.reporting import route_issues
from ledgerwright.schemas import INVOICE_KEY, ISSUE_KEY, LINE_KEY
from ledgerwright.sources.conform import rtrim_columns
from ledgerwright.sources.extracts import read_table


def _lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    lines = rtrim_columns(
        read_table(spark, data_dir, "invoice_lines").select(*LINE_KEY, *columns)
    )
    return one_row_per_key(lines, lines.columns)


def _headers(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return distinct_headers(
        read_table(spark, data_dir, "invoice_headers").select(*INVOICE_KEY, column)
    )


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's key columns and the concatenated key shown in reports."""
    return _lines(spark, data_dir).withColumn(
        "joined_key", accounts.composite_key(LINE_KEY)
    )


def compose_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's full sales account and full allowance account."""
    return _lines(
        spark, data_dir, "sale_acct", "sale_cc", "over_acct", "over_cc"
    ).select(
        *LINE_KEY,
        accounts.compose_account("sale_acct", "sale_cc").alias("sale_acc"),
        accounts.compose_account("over_acct", "over_cc").alias("over_acc"),
    )


def expected_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected allowance account for each sold line that matches a rule."""
    matched_lines = sold_line_accounts(spark, data_dir).where("sold_type IS NOT NULL")
    return matched_lines.select(*LINE_KEY, "sale_cc", "correct_over_acc")


def split_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each issue's expected account into the ledger's account and cost centre fields."""
    account, cost_centre = accounts.split_account("correct_over_acc")
    issues = build_march_issues(spark, data_dir)
    return issues.select(
        *ISSUE_KEY,
        "correct_over_acc",
        account.alias("new_acct"),
        cost_centre.alias("new_cc"),
    )


def escape_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """HTML-escape each line's stock number, which may be entered manually, for display in a digest."""
    return _lines(spark, data_dir, "stock_no").withColumn(
        "cell", markup.escape_cell("stock_no")
    )


def decode_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header's status code and label."""
    return _headers(spark, data_dir, "status_code").withColumn(
        "status", statuses.decode_status("status_code")
    )


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each header's status label to the key used to look up report settings."""
    labelled_headers = decode_status(spark, data_dir)
    return labelled_headers.select(
        *INVOICE_KEY, "status", text.normalize_status("status").alias("status_key")
    )


def status_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issue's status rank and colour under the month-end close settings."""
    styled_issues = with_status_styles(
        build_march_issues(spark, data_dir), settings_to_profile(spark, SETTINGS)
    )
    return styled_issues.select(*ISSUE_KEY, "status", "status_rank", "color")


def ymd_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header's yyyymmdd value and its parsed date, which is null if the value is invalid."""
    return _headers(spark, data_dir, "invoice_ymd").withColumn(
        "invoice_date", dates.ymd_to_date("invoice_ymd")
    )


def lookback_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each header's yyyymmdd value is on or after the March run's lookback cutoff."""
    cutoff = dates.lookback_cutoff(lit(MARCH_RUN.run_date), MARCH_RUN.lookback_days)
    headers = _headers(spark, data_dir, "invoice_ymd").withColumn("cutoff_ymd", cutoff)
    return headers.selectExpr(
        "*", "coalesce(invoice_ymd >= cutoff_ymd, false) AS within_lookback"
    )


def clean_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and cleaned email address of each issue's recipient."""
    return route_issues(spark, data_dir).select(
        *ISSUE_KEY, "email", text.clean_email("email").alias("address")
    )


def clean_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issue's raw recipient name and the cleaned candidate name for the recipient directory."""
    candidate_name = text.clean_name("name", fallback=text.clean_email("email"))
    return route_issues(spark, data_dir).select(
        *ISSUE_KEY, "name", candidate_name.alias("offered_name")
    )


def clean_address_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned CC list and issue count for each profile and recipient with issues."""
    profiles = read_table(spark, data_dir, "report_settings")
    issue_counts = (
        route_issues(spark, data_dir)
        .groupBy(text.clean_email("email").alias("email"), "status")
        .count()
    )
    return (
        with_status_styles(issue_counts.where("email IS NOT NULL"), profiles)
        .groupBy("profile", "email")
        .agg(F.sum("count").alias("issues"))
        .join(
            profiles.select("profile", text.clean_address_list("cc").alias("cc")),
            "profile",
        )
    )
