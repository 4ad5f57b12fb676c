"""Build per-recipient worklists of issues, colour-coded by status and numbered by priority.

Owners receive the issues routed to them. The reviewer, who posts the journal entries, receives every invoiced issue.
The issues are read more than once, so pass a materialized snapshot rather than the lazy audit DataFrame.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_prepend,
    desc,
    expr,
    get,
    inline,
    lit,
    struct,
    transform,
)

from ledgerwright.functions.statuses import is_invoiced, status_color, status_rank
from ledgerwright.functions.text import normalize_status
from ledgerwright.operators.ordering import OrderedGroups
from ledgerwright.operators.routing import join_recipient_issues
from ledgerwright.schemas import ISSUE_KEY, TABLE_SCHEMAS
from ledgerwright.settings import ReportSettings
from ledgerwright.sources.conform import find_column, require_columns
from ledgerwright.sources.extracts import Routing
from ledgerwright.sources.lookups import inline_lookup

OWNER, REVIEWER = "owner", "reviewer"
RECIPIENT_KEY = ["kind", "email"]

_TIE_BREAKERS = ("trade_key", "sold_unit", "sold_seq", *ISSUE_KEY)


def resolve_report_columns(
    df: DataFrame, requested_columns: Sequence[str], strict: bool = False
) -> list[str]:
    """Return the requested columns that exist in ``df``, in requested order. With ``strict``, raise on missing ones."""
    if strict:
        return require_columns(df, requested_columns, "the issues table")
    return [column for name in requested_columns if (column := find_column(df, name))]


def project_report_columns(
    issues: DataFrame, requested_columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Select the columns to display in a report."""
    return issues.select(resolve_report_columns(issues, requested_columns, strict))


def filter_invoiced(issues: DataFrame) -> DataFrame:
    """Return the invoiced issues, which need a journal entry whether or not they have an owner."""
    return issues.where(is_invoiced())


def settings_to_profile(spark: SparkSession, settings: ReportSettings) -> DataFrame:
    """Convert ``settings`` to a single-row DataFrame with the ``report_settings`` schema."""
    colors = [
        {"status": status, "color": color}
        for status, color in settings.status_colors.items()
    ]
    row = (
        "default",
        [name.upper() for name in settings.wanted_columns],
        settings.status_order,
        colors,
        settings.cc,
    )
    return inline_lookup(spark, [row], TABLE_SCHEMAS["report_settings"])


def with_status_styles(issues: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per issue and ``profile``, with that profile's ``status_rank`` and ``color``.

    Statuses are normalised before matching. Unmatched and null statuses get rank 0 and no colour. The manually
    maintained settings are evaluated once per configured status, not once per issue.
    """

    def build_styles(status: Column) -> Column:
        return transform(
            "profiles",
            lambda profile: struct(
                profile["profile"].alias("profile"),
                status_rank(status, profile["status_order"]).alias("status_rank"),
                status_color(status, profile["status_colors"]).alias("color"),
            ),
        )

    default_styles = expr(
        "transform(profiles, each -> struct(each.profile, 0 AS status_rank, string(NULL) AS color))"
    )
    settings = profiles.agg(
        expr("collect_list(struct(profile, status_order, status_colors)) AS profiles"),
        expr(
            "array_compact(flatten(collect_list(status_order) || collect_list(status_colors.status))) AS named"
        ),
    )
    lookup = settings.select(
        struct(
            transform("named", lambda status: normalize_status(status)).alias("keys"),
            array_prepend(transform("named", build_styles), default_styles).alias(
                "styles"
            ),
        )
    ).scalar()
    style_index = array_position(lookup["keys"], normalize_status("status")).cast("int")
    return issues.select("*", inline(get(lookup["styles"], style_index)))


def sort_by_priority(
    ranked_issues: DataFrame, lists: Sequence[str], ties: Sequence[str] = _TIE_BREAKERS
) -> DataFrame:
    """Add each row's ``position`` within its ``lists`` group, by descending status rank and invoice, then ``ties``."""
    ties = [
        name
        for name in dict.fromkeys(ties)
        if name != "invoice" and name in ranked_issues.columns
    ]
    sort_keys = [desc("status_rank"), desc("invoice"), *ties]
    return (
        OrderedGroups.of(ranked_issues, lists, sort_keys).with_position("position").rows
    )


def assign_to_owners(issues: DataFrame, routing: Routing) -> DataFrame:
    """Return the issues routed to an owner, with the recipient's ``kind``, ``email`` and ``name``."""
    return join_recipient_issues(issues, routing).withColumn("kind", lit(OWNER))


def assign_to_reviewer(issues: DataFrame, settings: ReportSettings) -> DataFrame:
    """Assign invoiced issues to the reviewer. Journals are entered from this list, so every column is required."""
    resolve_report_columns(issues, settings.wanted_columns, strict=True)
    reviewer_email = lit(settings.reviewer)
    return filter_invoiced(issues).withColumns(
        {"kind": lit(REVIEWER), "email": reviewer_email, "name": reviewer_email}
    )


def build_worklists(
    assigned_issues: DataFrame,
    settings: ReportSettings,
    lists: Sequence[str] = tuple(RECIPIENT_KEY),
    ties: Sequence[str] = _TIE_BREAKERS,
) -> DataFrame:
    """Add ``status_rank``, ``color`` and the worklist ``position`` to each assigned issue.

    A DataFrame without a status column cannot be prioritised and is returned unchanged.
    """
    if not find_column(assigned_issues, "status"):
        return assigned_issues
    styled_issues = with_status_styles(
        assigned_issues, settings_to_profile(assigned_issues.sparkSession, settings)
    ).drop("profile")
    return sort_by_priority(styled_issues, lists, ties)


def build_profile_worklists(
    issues: DataFrame, routing: Routing, profiles: DataFrame
) -> DataFrame:
    """Build the owners' worklists for each stored report settings profile."""
    return sort_by_priority(
        with_status_styles(assign_to_owners(issues, routing), profiles),
        ["profile", "email"],
    )
