"""Machine learning queries on the ledger: prediction, clustering, forecasting and anomaly detection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerwright.models import anomalies, clusters, forecast, risk, suggestions
from ledgerwright.queries.close import SEED
from ledgerwright.sources.extracts import Ledger, read_tables
from ledgerwright.sources.workspace import make_unique_path


def miscoding_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a risk model on invoiced deals, then use it to score open deals."""
    ledger = Ledger.read(spark, data_dir)
    model_path = make_unique_path(spark, "risk-model")
    risk.train_risk_model(ledger, model_path)
    return risk.score_open_pairs(ledger, model_path)


def suggest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an account for each open trade-in that the rules cannot evaluate."""
    return suggestions.suggest_accounts(Ledger.read(spark, data_dir))


def infer_unit_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the unit type (new, used or rental) of sold lines that are not invoiced or lack a usable unit record."""
    return suggestions.infer_unit_type(
        *read_tables(spark, data_dir, "invoice_lines", "invoice_headers", "units")
    )


def salesperson_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group salespeople into four clusters by the types of miscoding on their deals."""
    return clusters.cluster_profiles(
        clusters.mistake_profiles(Ledger.read(spark, data_dir)), clusters=4, seed=SEED
    )


def forecast_miscoding_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-sample forecasts and actual miscoding counts per branch for the four full weeks of March."""
    return forecast.forecast_weeks(
        forecast.weekly_miscodings(Ledger.read(spark, data_dir)), date(2024, 3, 4)
    )


def unusual_codings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all invoice lines by the anomaly score of their accounts and cost centres."""
    return anomalies.score_coding_anomalies(
        *read_tables(spark, data_dir, "invoice_lines", "invoice_headers", "units")
    )
