"""Deterministic sampling.

Records are sampled by a seeded hash of their key, so the sample is unaffected by input order,
duplicate rows or task retries.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    least,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from ledgerwright.operators.audit import filter_sale_lines, prefilter_units
from ledgerwright.operators.pairs import count_auditable_pairs, sum_pair_counts
from ledgerwright.schemas import BRANCH_KEY, INVOICE_KEY, LINE_KEY
from ledgerwright.sources.conform import rtrim_columns
from ledgerwright.sources.extracts import Ledger


def sample_for_review(updates: DataFrame, per_branch: int, seed: int) -> DataFrame:
    """Return a stratified sample of up to ``per_branch`` repairs per branch, each with its sampling ``weight``."""
    # Filtering on the rank lets each task keep only its local top rows per branch before the shuffle.
    sample_window = Window.partitionBy(BRANCH_KEY).orderBy(
        xxhash64(lit(seed), *LINE_KEY), *LINE_KEY
    )
    sampled = updates.withColumn("turn", row_number().over(sample_window)).where(
        col("turn") <= per_branch
    )
    stratum_sizes = updates.groupBy(BRANCH_KEY).agg(expr("count(*) AS stratum_lines"))
    weight = col("stratum_lines") / least("stratum_lines", lit(per_branch))
    return sampled.join(stratum_sizes, BRANCH_KEY).select(
        *LINE_KEY,
        "old_acct",
        "old_cc",
        "new_acct",
        "new_cc",
        "stratum_lines",
        weight.alias("weight"),
    )


def estimate_miscoding_volume(ledger: Ledger, one_in: int, seed: int) -> DataFrame:
    """Estimate each division's miscoded pairs over all history by auditing one invoice in ``one_in``.

    Lines and headers are sampled by the same hash of the invoice key, so both are filtered before any shuffle.
    """
    is_sampled = pmod(xxhash64(lit(seed), *INVOICE_KEY), lit(one_in)) == 0
    lines, headers = (
        rtrim_columns(table, only=INVOICE_KEY)
        for table in (ledger.lines, ledger.headers)
    )
    sampled_lines = lines.where(is_sampled)
    sampled_ledger = Ledger(
        sampled_lines,
        headers.where(is_sampled),
        prefilter_units(ledger.units, filter_sale_lines(sampled_lines)),
        ledger.rules,
    )
    division_key = ["company", "division"]
    return (
        headers.select(INVOICE_KEY)
        .distinct()
        .groupBy(division_key)
        .agg(
            expr("count(*) AS invoices"), count_if(is_sampled).alias("sampled_invoices")
        )
        .join(
            sum_pair_counts(count_auditable_pairs(sampled_ledger), *division_key),
            division_key,
            "left",
        )
        .selectExpr(
            *division_key,
            "invoices",
            "sampled_invoices",
            f"coalesce(miscoded, 0) * {one_in:d} AS estimate",
        )
    )
