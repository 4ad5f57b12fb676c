"""Graph analysis of trade chains and deal families. Edges run from a sold unit to the units traded in for it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ledgerwright.analytics.units import filter_unit_lines
from ledgerwright.concurrency import run_concurrently
from ledgerwright.operators.graph import connected_components, find_nearest_roots
from ledgerwright.operators.joins import join_summary
from ledgerwright.operators.key_filters import prefilter_by_keys
from ledgerwright.schemas import SEGMENT_KEY, UNIT_KEY
from ledgerwright.sources.workspace import materialize

_SCOPE = ["company", "division"]
_STEP = 2


def _units(lines: DataFrame) -> DataFrame:
    return filter_unit_lines(lines).selectExpr(*_SCOPE, "stock_no AS node").distinct()


def _trade_in_deals(unit_lines: DataFrame) -> DataFrame:
    """Return segments with both a sale and a trade-in, with their min (``first_sold``) and max (``last_sold``) sold unit."""
    return (
        unit_lines.groupBy(F.hash("invoice"), *SEGMENT_KEY)
        .agg(
            expr("min(if(line_type = 'L', stock_no, NULL)) AS first_sold"),
            expr("max(if(line_type = 'L', stock_no, NULL)) AS last_sold"),
            expr("bool_or(line_type = 'T') AS has_trade"),
        )
        .where("has_trade AND first_sold IS NOT NULL")
        .select(*SEGMENT_KEY, "first_sold", "last_sold")
    )


def build_trade_edges(lines: DataFrame) -> DataFrame:
    """Build edges from sold units to traded-in units, at most one per ledger line.

    A deal that sells several units becomes an intermediate node with half-length edges on each side, so the
    edge count of a fleet deal is linear in its number of lines rather than quadratic.
    """
    unit_lines = filter_unit_lines(lines)
    deals = _trade_in_deals(unit_lines).selectExpr(
        *SEGMENT_KEY, "if(first_sold = last_sold, first_sold, NULL) AS only_sold"
    )
    # Trimmed stock numbers never end in a space, so a deal's node id cannot collide with a unit's.
    deal_node = (
        "coalesce(only_sold, concat(to_json(struct(branch, invoice, segment)), ' '))"
    )
    return (
        join_summary(unit_lines, deals, SEGMENT_KEY)
        .selectExpr(
            *_SCOPE,
            f"if(line_type = 'L', stock_no, {deal_node}) AS src",
            f"if(line_type = 'L', {deal_node}, stock_no) AS dst",
            f"bigint(if(only_sold IS NULL, {_STEP // 2}, {_STEP})) AS length",
        )
        .where("src <> dst")
    )


def trade_chain_depth(lines: DataFrame) -> DataFrame:
    """Compute each unit's depth in trades from its nearest root sale; null if no root reaches it (a closed cycle)."""
    units, edges = run_concurrently(
        lines.sparkSession,
        lambda: materialize(_units(lines), "units"),
        lambda: materialize(build_trade_edges(lines), "links"),
    )
    return units.join(
        find_nearest_roots(units, edges, _SCOPE), [*_SCOPE, "node"], "left"
    ).selectExpr(
        *_SCOPE,
        "node AS stock_no",
        f"int(distance DIV {_STEP}) AS depth",
        "origin AS root_stock_no",
    )


def _summarize_unit_groups(memberships: DataFrame, issues: DataFrame) -> DataFrame:
    """Return each unit's ``issues`` count, its minimum group id as ``node``, and whether it ``bridges`` several groups.

    An ungrouped unit uses its own stock number. This cannot collide with a group id, which always belongs to a member.
    """
    combined = memberships.selectExpr("*", "false AS is_issue").union(
        issues.selectExpr(*_SCOPE, "sold_unit", "string(NULL)", "true")
    )
    return (
        combined.groupBy(F.hash("stock_no"), *UNIT_KEY)
        .agg(
            expr("coalesce(min(deal_group), stock_no) AS node"),
            expr("min(deal_group) <> max(deal_group) AS bridges"),
            expr("count_if(is_issue) AS issues"),
            expr("bool_and(is_issue) AS on_no_line"),
        )
        .where("NOT on_no_line")
        .select(*UNIT_KEY, "node", "bridges", "issues")
    )


def _build_group_edges(memberships: DataFrame, units: DataFrame) -> DataFrame:
    """For each unit in several groups, build edges from its minimum group to its other groups."""
    bridging_units = units.where("bridges")
    return (
        join_summary(
            prefilter_by_keys(memberships, bridging_units, UNIT_KEY),
            bridging_units,
            UNIT_KEY,
        )
        .where("node <> deal_group")
        .selectExpr(*_SCOPE, "node AS src", "deal_group AS dst")
    )


def deal_families(lines: DataFrame, issues: DataFrame) -> DataFrame:
    """Return each unit's family (connected component of trades), keyed by its smallest unit, with size and issue count.

    The units of a deal are first collapsed into a group keyed by its ``first_sold`` unit. Connected components then
    runs only on groups that share a unit, skipping the many isolated deals.
    """
    unit_lines = filter_unit_lines(lines)
    lines_with_deals = join_summary(
        unit_lines, _trade_in_deals(unit_lines), SEGMENT_KEY, "left"
    )
    memberships = materialize(
        lines_with_deals.selectExpr(*UNIT_KEY, "first_sold AS deal_group"),
        "memberships",
    )
    units = materialize(_summarize_unit_groups(memberships, issues), "units")
    components = connected_components(
        materialize(_build_group_edges(memberships, units), "links"), _SCOPE
    )
    members = materialize(
        join_summary(units, components, [*_SCOPE, "node"], "left").selectExpr(
            *UNIT_KEY, "coalesce(leader, node) AS leader", "issues"
        ),
        "members",
    )
    families = members.groupBy(F.hash("leader"), *_SCOPE, "leader").agg(
        expr("min(stock_no) AS family"),
        expr("count(*) AS family_units"),
        expr("sum(issues) AS family_issues"),
    )
    labelled = join_summary(members, families, [*_SCOPE, "leader"])
    return labelled.select(*UNIT_KEY, "family", "family_units", "family_issues")
