"""Root cause analysis and frequent pattern mining for miscoded trade-ins."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, expr, lit

from ledgerwright.functions.accounts import account_prefix
from ledgerwright.operators.joins import broadcast_if_small
from ledgerwright.operators.pairs import count_auditable_pairs, sum_pair_counts
from ledgerwright.sources.conform import rtrim_columns
from ledgerwright.sources.extracts import Ledger
from ledgerwright.sources.workspace import materialize

CAUSES = ["wrong_suffix", "wrong_unit_type", "wrong_class", "unknown_account"]
PATTERN_COLUMNS = ["branch", "rule_key", "salesperson", "status_code"]


def _sum_column(df: DataFrame, column: str) -> Column:
    return df.select(F.sum(column)).scalar()


def _meets_min_share(count_col: str, min_share: Fraction, total: Column) -> Column:
    """Check that a count is at least ``min_share`` of ``total``, using integer arithmetic for an exact threshold."""
    return col(count_col) * min_share.denominator >= total * min_share.numerator


def count_causes(ledger: Ledger, by: Sequence[str] = ()) -> DataFrame:
    """Count miscoded ``pairs`` per rule, booked prefix and the sale columns in ``by``, and classify their ``cause``."""
    classes_by_prefix = (
        rtrim_columns(ledger.rules)
        .groupBy(expr("acct_prefix AS booked_prefix"))
        .agg(expr("collect_set(left(rule_id, 1)) AS classes"))
    )
    prefix_cols = {
        "booked_prefix": account_prefix("current_over_acc"),
        "own_prefix": account_prefix("correct_over_acc"),
    }
    miscoded = (
        count_auditable_pairs(ledger, ["rule_key", *by])
        .where("miscoded > 0")
        .withColumns(prefix_cols)
    )
    return (
        sum_pair_counts(miscoded, *by, "rule_key", *prefix_cols)
        .join(broadcast_if_small(classes_by_prefix), "booked_prefix", "left")
        .selectExpr(
            *by,
            "rule_key",
            "booked_prefix",
            """CASE
                WHEN booked_prefix = own_prefix THEN 'wrong_suffix'
                WHEN array_contains(classes, left(rule_key, 1)) THEN 'wrong_unit_type'
                WHEN classes IS NOT NULL THEN 'wrong_class'
                ELSE 'unknown_account'
            END AS cause""",
            "pairs",
        )
    )


def miscoding_causes(ledger: Ledger) -> DataFrame:
    """Return :func:`count_causes` with each booked prefix's ``share`` of its rule's miscodings."""
    rule_total = F.sum("pairs").over(Window.partitionBy("rule_key"))
    return count_causes(ledger).withColumn("share", col("pairs") / rule_total)


def frequent_miscodings(
    ledger: Ledger, min_share: Fraction = Fraction(2, 1000)
) -> DataFrame:
    """Return the (booked, correct) account substitutions that make up at least ``min_share`` of all miscodings.

    The chart of accounts bounds their cardinality, so they are aggregated map-side and ``estimate`` is exact.
    """
    miscoded = count_auditable_pairs(ledger).where("miscoded > 0")
    counts = materialize(
        sum_pair_counts(miscoded, "current_over_acc", "correct_over_acc"),
        "substitutions",
    )
    total = _sum_column(counts, "miscoded")
    return counts.where(_meets_min_share("miscoded", min_share, total)).select(
        "current_over_acc",
        "correct_over_acc",
        expr("miscoded AS estimate"),
        total.alias("total"),
    )


def miscoding_patterns(
    ledger: Ledger, min_share: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Find combinations of branch, rule, salesperson and status covering at least ``min_share`` of all miscodings.

    ``lift`` is the pattern's miscoding rate divided by the overall rate. With only four columns, a cube over
    the pre-aggregated counts finds every frequent pattern in one pass.
    """
    counts = materialize(
        sum_pair_counts(
            count_auditable_pairs(ledger, ["rule_key", "salesperson"]), *PATTERN_COLUMNS
        ),
        "cells",
    )
    total_pairs = _sum_column(counts, "pairs")
    total_miscoded = _sum_column(counts, "miscoded")
    has_no_blank_values = " AND ".join(
        f"(grouping({name}) = 1 OR {name} <> '')" for name in PATTERN_COLUMNS
    )
    pattern = concat_ws(
        ";", *(concat(lit(f"{name}="), name) for name in PATTERN_COLUMNS)
    )
    lift = expr("miscoded / pairs") / (total_miscoded / total_pairs)
    return (
        counts.cube(PATTERN_COLUMNS)
        .agg(
            *map(
                expr,
                (
                    "sum(pairs) AS pairs",
                    "sum(miscoded) AS miscoded",
                    f"{has_no_blank_values} AS is_pattern",
                ),
            )
        )
        .withColumn("pattern", pattern)
        .where("is_pattern AND pattern <> '' AND miscoded > 0")
        .where(_meets_min_share("miscoded", min_share, total_miscoded))
        .select("pattern", "pairs", "miscoded", lift.alias("lift"))
    )
