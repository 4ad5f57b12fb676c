"""Anomaly scoring for code combinations that violate no rule but are rare in the ledger.

Lines are aggregated by code combination, and only the combinations are scored and ranked. Their cardinality
is bounded by the chart of accounts and its data entry errors, regardless of ledger size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest, lit, log2, struct

from ledgerwright.operators.audit import distinct_headers, join_unit_master
from ledgerwright.operators.joins import broadcast_if_small
from ledgerwright.schemas import INVOICE_KEY, LINE_KEY, LINE_VALUES
from ledgerwright.sources.conform import rtrim_columns
from ledgerwright.sources.workspace import materialize

CODING_COLUMNS = [
    "line_type",
    "branch",
    "unit_type",
    "sale_acct",
    "sale_cc",
    "over_acct",
    "over_cc",
]

# Maps each aspect of a coding to (value expressions, context expressions that should largely determine the value).
ASPECTS = {
    "sales_account": (["sale_acct"], ["line_type", "left(sale_cc, 1)", "unit_type"]),
    "product_class": (["left(sale_cc, 1)"], ["line_type", "sale_acct"]),
    "sales_branch": (
        ["substring(sale_cc, 2) = branch", "length(sale_cc)"],
        ["line_type", "branch"],
    ),
    "allowance_branch": (
        ["substring(over_cc, 2) = branch", "length(over_cc)"],
        ["line_type", "branch"],
    ),
    "allowance_account": (["over_acct", "left(over_cc, 1)"], ["line_type"]),
}


def _score(codings: DataFrame) -> DataFrame:
    """Score each coding by the L2 norm of its per-aspect surprisal, -log2 P(value | context).

    A single defect, such as a missing cost centre, often affects two aspects. A plain sum would
    rank it above an account that appears on no other line.
    """
    scored = codings
    for aspect, (value, context) in ASPECTS.items():
        keys = {
            "context": expr(f"struct({', '.join(context)})"),
            "value": expr(f"struct({', '.join(value)})"),
        }
        counts = (
            codings.withColumns(keys).groupBy(*keys).agg(expr("sum(lines) AS alike"))
        )
        surprisal = log2(
            F.sum("alike").over(Window.partitionBy("context")) / col("alike")
        )
        scored = scored.withColumns(keys).join(
            counts.select(*keys, surprisal.alias(aspect)), list(keys)
        )
    top_aspect = greatest(
        *(
            struct(col(aspect).alias("bits"), lit(aspect).alias("name"))
            for aspect in ASPECTS
        )
    )
    sum_of_squares = " + ".join(f"{aspect} * {aspect}" for aspect in ASPECTS)
    return scored.select(
        "coding",
        "lines",
        top_aspect["name"].alias("oddest_aspect"),
        expr(f"round(sqrt({sum_of_squares}), 2) AS score"),
    )


def _ranks(scored: DataFrame) -> DataFrame:
    """Rank each score as 1 + the number of higher-scoring lines. Rounding leaves only a few thousand distinct scores."""
    higher_count = F.sum("lines").over(Window.orderBy(desc("score"))) - col("lines")
    return (
        scored.groupBy("score")
        .agg(expr("sum(lines) AS lines"))
        .select("score", (higher_count + 1).alias("rank"))
    )


def score_coding_anomalies(
    lines: DataFrame, headers: DataFrame, units: DataFrame
) -> DataFrame:
    """Return every line with its ``score`` in bits, top contributing aspect and ``rank``. Ties share a rank."""
    sale_lines, other_lines = (
        rtrim_columns(lines.where(condition)).distinct()
        for condition in ("line_type = 'L'", "line_type <> 'L'")
    )
    with_units = join_unit_master(sale_lines, units, attributes=["unit_type"]).drop(
        "has_unit"
    )
    typed_lines = materialize(
        with_units.unionByName(other_lines, allowMissingColumns=True), "typed-lines"
    )
    codings = (
        typed_lines.groupBy(CODING_COLUMNS)
        .agg(expr("count(*) AS lines"))
        .withColumn("coding", struct(*CODING_COLUMNS))
    )
    scored = materialize(_score(materialize(codings, "codings")), "scored-codings")
    return (
        typed_lines.join(
            distinct_headers(headers.drop("invoice_ymd")), INVOICE_KEY, "left"
        )
        .withColumn("coding", struct(*CODING_COLUMNS))
        .join(scored, "coding")
        .join(broadcast_if_small(_ranks(scored)), "score")
        .select(
            *LINE_KEY,
            *LINE_VALUES,
            "unit_type",
            "status_code",
            "oddest_aspect",
            "score",
            "rank",
        )
    )
