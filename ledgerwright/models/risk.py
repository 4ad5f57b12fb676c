"""Predict the probability that a deal is miscoded from what was sold and where, never from the account itself."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerwright.functions.statuses import INVOICED_CODE, OPEN_CODES
from ledgerwright.operators.audit import distinct_headers
from ledgerwright.operators.pairs import (
    count_auditable_pairs,
    build_pairs_for_invoices,
    sum_pair_counts,
)
from ledgerwright.schemas import ISSUE_KEY
from ledgerwright.sources.extracts import Ledger
from ledgerwright.sources.task_sizes import bounded_tasks
from ledgerwright.sources.workspace import materialize

FEATURES = [
    "branch",
    "salesperson",
    "rule_key",
    "unit_type",
    "place_in_deal",
    "sold_for_other_branch",
]

_NUM_HASHED_FEATURES = 2**14
_REGULARIZATION = 0.02
_MAX_ITERATIONS = 30


def _deal_position_expr(seq_col: str) -> str:
    return f"CASE WHEN {seq_col} <= 1 THEN 'first' WHEN {seq_col} <= 3 THEN 'added' ELSE 'fleet' END AS place_in_deal"


def _with_features(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn(
        "sold_for_other_branch", expr("substring(sale_cc, 2) <> branch")
    )


def train_risk_model(ledger: Ledger, model_path: str) -> None:
    """Fit a logistic regression on invoiced pairs and save it to ``model_path``, which must not exist yet.

    All features are categorical, so pairs are pre-aggregated by feature combination. The optimiser then
    iterates over the weighted counts instead of the full ledger.
    """
    sale_columns = [
        "salesperson",
        "rule_key",
        "unit_type",
        "sale_cc",
        _deal_position_expr("seq"),
    ]
    pair_counts = sum_pair_counts(
        _with_features(count_auditable_pairs(ledger, sale_columns, [INVOICED_CODE])),
        *FEATURES,
    )
    # One featureless example per class keeps the fit well defined when history is empty or has a single class.
    prior = ledger.lines.sparkSession.sql("SELECT 2L AS pairs, 1L AS miscoded")
    examples = (
        pair_counts.unionByName(prior, allowMissingColumns=True)
        .selectExpr(
            *FEATURES, "stack(2, 1D, miscoded, 0D, pairs - miscoded) AS (label, weight)"
        )
        .where("weight > 0")
    )
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=_REGULARIZATION, maxIter=_MAX_ITERATIONS, tol=1e-4
    )
    with bounded_tasks(ledger.lines):
        examples = materialize(examples, "risk-examples")
    model = regression.fit(hasher.transform(examples))
    PipelineModel([hasher, model]).save(model_path)


def score_open_pairs(ledger: Ledger, model_path: str) -> DataFrame:
    """Return the saved model's ``risk`` and the actual ``miscoded`` flag for each auditable pair on an open invoice.

    The risk is calibrated on invoiced history. Open deals are miscoded more often, so it is best used for ranking.
    """
    pairs = build_pairs_for_invoices(
        ledger, distinct_headers(ledger.headers, OPEN_CODES)
    ).where("current_over_acc IS NOT NULL")
    with_features = _with_features(pairs).selectExpr(
        "*", _deal_position_expr("sold_seq")
    )
    select_exprs = [
        *dict.fromkeys([*ISSUE_KEY, *FEATURES]),
        "current_over_acc <> correct_over_acc AS miscoded",
    ]
    with bounded_tasks(ledger.lines):
        open_pairs = materialize(with_features.selectExpr(*select_exprs), "open-pairs")
    scored = PipelineModel.load(model_path).transform(open_pairs)
    return scored.select(
        *ISSUE_KEY, "miscoded", vector_to_array("probability")[1].alias("risk")
    )
