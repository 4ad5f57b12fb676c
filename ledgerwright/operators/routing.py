"""Route audit issues to their notification recipients."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, row_number

from ledgerwright.functions.statuses import is_invoiced
from ledgerwright.functions.text import (
    clean_email,
    clean_name,
    is_not_blank,
    normalize_address,
)
from ledgerwright.operators.joins import broadcast_if_small
from ledgerwright.sources.conform import (
    find_column,
    quote_identifier,
    require_columns,
    rtrim_columns,
)
from ledgerwright.sources.extracts import Routing
from ledgerwright.sources.workspace import materialize

# Every issue owner is assigned this role, across all branches.
RECIPIENT_ROLE = "Settlement Auditor"
RECIPIENT_BRANCH = "All"


def with_route_key(issues: DataFrame, overrides: DataFrame) -> DataFrame:
    """Add ``overridden`` and ``route_key``: the salesperson if listed in ``overrides``, otherwise the branch."""
    has_override = col("salesperson").isin(broadcast_if_small(rtrim_columns(overrides)))
    return issues.withColumn(
        "overridden", coalesce(has_override, lit(False))
    ).withColumn("route_key", expr("if(overridden, salesperson, branch)"))


def route_issues(issues: DataFrame, routing: Routing) -> DataFrame:
    """Add ``route_key`` and the route's ``name`` and ``email``, which are null if no route matches."""
    return (
        with_route_key(issues, routing.overrides)
        .join(broadcast_if_small(rtrim_columns(routing.routes)), "route_key", "left")
        .select(*issues.columns, "route_key", "name", "email")
    )


def build_recipient_directory(routed_issues: DataFrame) -> DataFrame:
    """Return one row per valid email address in the routed issues, keeping the longest name for each.

    A null or blank name falls back to the address. The result is empty if there is no email column.
    """
    email, name = (
        col(quote_identifier(column)) if column else lit(None).cast("string")
        for column in (
            find_column(routed_issues, "email"),
            find_column(routed_issues, "name"),
        )
    )
    contacts = routed_issues.select(email.alias("email"), name.alias("name")).distinct()
    return (
        contacts.withColumn("email", clean_email("email"))
        .where("email IS NOT NULL")
        .withColumn("name", clean_name("name", fallback="email"))
        .groupBy("email")
        .agg(expr("min_by(name, struct(-length(name), name)) AS name"))
        .withColumns({"role": lit(RECIPIENT_ROLE), "branch": lit(RECIPIENT_BRANCH)})
    )


def filter_complete_recipients(recipients: DataFrame) -> DataFrame:
    """Drop recipients with a blank email, name, role or branch."""
    return recipients.where(
        is_not_blank("email")
        & is_not_blank("name")
        & is_not_blank("role")
        & is_not_blank("branch")
    )


def sort_recipients(recipients: DataFrame) -> DataFrame:
    """Number recipients in email order. An unpartitioned window is safe, as there is at most one row per route."""
    return recipients.withColumn(
        "position", row_number().over(Window.orderBy("email")).cast("bigint")
    )


def join_recipient_issues(issues: DataFrame, routing: Routing) -> DataFrame:
    """Join issues to their recipients, using the directory's ``email`` and ``name`` rather than the route's.

    Addresses are cleaned once per route in use, and the result is broadcast if small to avoid shuffling the issues.
    """
    keyed_issues = with_route_key(issues, routing.overrides)
    used_routes = (
        keyed_issues.select("route_key")
        .distinct()
        .join(broadcast_if_small(rtrim_columns(routing.routes)), "route_key")
    )
    used_routes = used_routes.coalesce(1)
    recipients = filter_complete_recipients(
        build_recipient_directory(used_routes)
    ).select("email", "name")
    owners = used_routes.select(
        "route_key", normalize_address("email").alias("email")
    ).join(recipients, "email")
    return keyed_issues.join(
        broadcast_if_small(materialize(owners, "owners")), "route_key"
    ).select("email", *issues.columns, "name")


def slice_by_recipient(routed_issues: DataFrame, address: str | None) -> DataFrame:
    """Return the issues routed to ``address``, normalizing both sides. A blank address matches nothing."""
    (email_col,) = require_columns(routed_issues, ["email"], "the routed issues")
    target = lit(address or "")
    return routed_issues.where(
        is_not_blank(target)
        & (normalize_address(quote_identifier(email_col)) == normalize_address(target))
    )


def compute_route_coverage(issues: DataFrame, routing: Routing) -> DataFrame:
    """Return issue counts and delivery state for every route key that is configured or referenced by an issue."""
    issue_counts = (
        with_route_key(issues, routing.overrides)
        .groupBy("route_key")
        .agg(
            expr("count(*) AS issues"),
            count_if(is_invoiced()).alias("invoiced_issues"),
            expr("count_if(overridden) AS override_issues"),
        )
    )
    routes = rtrim_columns(routing.routes).select(
        "route_key", clean_email("email").alias("email"), expr("true AS known")
    )
    return routes.join(issue_counts, "route_key", "full").selectExpr(
        "route_key",
        "email",
        *(
            f"coalesce({column}, 0) AS {column}"
            for column in ("issues", "invoiced_issues", "override_issues")
        ),
        """CASE
            WHEN known IS NULL THEN 'no_route'
            WHEN email IS NULL THEN 'bad_address'
            WHEN issues IS NULL THEN 'unused'
            ELSE 'delivered'
        END AS state""",
    )
