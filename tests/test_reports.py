"""Tests for routing, worklists, digests and the outbox. All email addresses and names are fictitious."""

import html
import json
import re
from dataclasses import replace

import pytest

from ledgerwright import audit_accounts
from ledgerwright.operators.routing import (
    filter_complete_recipients,
    build_recipient_directory,
    slice_by_recipient,
)
from ledgerwright.operators.worklists import (
    assign_to_owners,
    assign_to_reviewer,
    build_worklists,
)
from ledgerwright.queries import steps
from ledgerwright.sources.conform import SchemaError
from ledgerwright.sources.workspace import materialize
from tests.support.tables import to_multiset
from tests.support.worked_examples import RUN, SETTINGS


@pytest.fixture(scope="module")
def issues(ledger):
    return materialize(audit_accounts(ledger, RUN), "issues")


def extract_body_rows(table_html):
    return re.findall("<tr.*?</tr>", table_html.partition("<tbody>")[2])


def test_recipient_directory_picks_longest_name_and_breaks_ties_alphabetically(spark):
    routed_df = spark.sql(
        """SELECT * FROM VALUES ('a@example.com', 'Desk A'), ('A@example.com ', NULL), ('nobody', 'Nobody'),
            ('b@x', 'Desk Z'), ('b@x', ' Desk B '), ('b@x', '🌲🌲🌲🌲🌲') AS routed(EMAIL, Name)"""
    )
    directory_df = build_recipient_directory(routed_df).select("email", "name")
    assert set(to_multiset(directory_df)) == {
        ("a@example.com", "a@example.com"),
        ("b@x", "Desk B"),
    }
    assert all(
        row.name == row.email
        for row in build_recipient_directory(routed_df.drop("Name")).collect()
    )
    assert build_recipient_directory(routed_df.drop("EMAIL")).isEmpty()


def test_incomplete_recipients_are_skipped(spark):
    recipients_df = spark.sql(
        r"""SELECT * FROM VALUES ('a@x', 'A', 'Auditor', 'All'), (' ', 'B', 'Auditor', 'All'),
            ('c@x', NULL, 'Auditor', 'All'), ('d@x', 'D', '\t', 'All'), ('e@x', 'E', 'Auditor', '')
            AS recipients(email, name, role, branch)"""
    )
    assert [
        row.email for row in filter_complete_recipients(recipients_df).collect()
    ] == ["a@x"]


def test_slice_by_recipient_is_case_insensitive_and_requires_email_column(spark):
    routed_df = spark.sql(
        "SELECT * FROM VALUES (1, ' A@x'), (2, 'b@x'), (3, ' '), (4, NULL) AS routed(id, EMail)"
    )
    for address, expected in {"a@X\n": [1], "": [], None: []}.items():
        assert [
            row.id for row in slice_by_recipient(routed_df, address).collect()
        ] == expected
    with pytest.raises(SchemaError, match="email"):
        slice_by_recipient(routed_df.drop("EMail"), "a@x")


def test_assign_to_reviewer_raises_on_missing_column(issues):
    with pytest.raises(SchemaError, match="sale_acc"):
        assign_to_reviewer(issues.drop("sale_acc"), SETTINGS)


def test_worklists_retain_unknown_and_unnormalized_statuses(spark):
    assigned_df = spark.sql(
        """SELECT 'owner' AS kind, 'a@x' AS email, * FROM VALUES
            ('1', 'Pending'), ('2', 'pending '), ('3', 'Void'), ('4', NULL), ('0', ' INVOICED') AS t(invoice, status)"""
    )
    worklist_df = (
        build_worklists(assigned_df, SETTINGS)
        .orderBy("position")
        .select("status", "status_rank", "color")
    )
    assert worklist_df.collect() == [
        (" INVOICED", 3, "#F5B7B1"),
        ("pending ", 1, "#F5ECB1"),
        ("Pending", 1, "#F5ECB1"),
        (None, 0, None),
        ("Void", 0, None),
    ]
    assert (
        build_worklists(no_status_df := assigned_df.drop("status"), SETTINGS)
        is no_status_df
    )
