"""Analytics queries on miscodings and traded-in units."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwright.analytics import causes, deals, rates, sampling, units, workload
from ledgerwright.operators.repair import corrections
from ledgerwright.queries.close import (
    MARCH_RUN,
    SEED,
    build_march_issues,
    create_outputs,
)
from ledgerwright.sources.extracts import Ledger, read_table, read_tables
from ledgerwright.sources.workspace import materialize


def miscoding_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return miscoding rates by company, division, branch and sold unit type, with subtotals."""
    return rates.miscoding_rollup(Ledger.read(spark, data_dir), MARCH_RUN)


def monthly_miscoding_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly miscoding rate for each branch."""
    return rates.monthly_miscoding_trend(Ledger.read(spark, data_dir))


def miscoding_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each branch's daily miscoding count against a baseline of the preceding four weeks."""
    return rates.miscoding_spikes(Ledger.read(spark, data_dir))


def top_miscoding_salespeople(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three salespeople per branch by number of miscoded trade-in lines."""
    return rates.top_miscoding_salespeople(Ledger.read(spark, data_dir))


def approx_issue_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return age percentiles of miscoded trade-ins per branch and status."""
    return rates.issue_age_quantiles(Ledger.read(spark, data_dir), MARCH_RUN.run_date)


def miscoding_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count miscodings by rule, booked account prefix and cause."""
    return causes.miscoding_causes(Ledger.read(spark, data_dir))


def frequent_miscodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent combinations of incorrect and expected account."""
    return causes.frequent_miscodings(Ledger.read(spark, data_dir))


def miscoding_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attribute combinations found in at least 1% of miscodings, with their lift."""
    return causes.miscoding_patterns(Ledger.read(spark, data_dir))


def repair_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how long April's invoices stayed open and how many were posted before any scheduled run saw them."""
    return workload.repair_window(read_table(spark, data_dir, "header_changes"))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ten automatic corrections per branch for manual review."""
    updates = materialize(
        corrections(build_march_issues(spark, data_dir)), "corrections"
    )
    return sampling.sample_for_review(updates, per_branch=10, seed=SEED)


def estimate_miscoding_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of a full historical cleanup from a 10% sample of invoices."""
    return sampling.estimate_miscoding_volume(
        Ledger.read(spark, data_dir), one_in=10, seed=SEED
    )


def trade_in_resales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each invoiced trade-in to the next sale of the same unit."""
    return units.trade_in_resales(
        *read_tables(spark, data_dir, "invoice_lines", "invoice_headers", "units")
    )


def repeated_trade_ins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find units that were traded in twice with no sale in between."""
    return units.repeated_trade_ins(
        *read_tables(spark, data_dir, "invoice_lines", "invoice_headers")
    )


def approx_distinct_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct invoices and traded-in units per branch, monthly and overall, from stored monthly sketches."""
    sketches = units.sketch_trade_ins(
        *read_tables(spark, data_dir, "invoice_lines", "invoice_headers")
    )
    return units.estimate_from_sketches(
        create_outputs(spark, "sketches").monthly_sketches.replace(
            sketches, MARCH_RUN.tag
        )
    )


def trade_chain_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's nearest root sale and its depth in the trade chain."""
    return deals.trade_chain_depth(read_table(spark, data_dir, "invoice_lines"))


def deal_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's deal family (connected component), with the family's size and issue count."""
    return deals.deal_families(
        read_table(spark, data_dir, "invoice_lines"),
        build_march_issues(spark, data_dir),
    )
