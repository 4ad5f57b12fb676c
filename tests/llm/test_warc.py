"""Tests for reading and writing WARC files. All pages, embedded archives and corrupt files are synthetic."""

import gzip
from datetime import UTC, datetime
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import AnalysisException, PythonException

from ledgerwright.llm import queries
from ledgerwright.llm.queries_sql import WARC_PAGE_INDEX
from ledgerwright.llm.warc import (
    index_pages,
    list_archives,
    read_archives,
    write_archives,
)
from ledgerwright.llm.warc_format import format_record, parse_record
from tests.llm.samples import generate_text, run_sql, table, with_extra_columns
from tests.support.tables import to_multiset

CAPTURED_AT = datetime(2024, 4, 1, tzinfo=UTC)
PAGE_SCHEMA = "page_id long, url string, html string"
EMBEDDED_WARC_RECORD = format_record(
    {"WARC-Type": "response", "Page-ID": 666}, b"not a page", None
)

PAGES = [
    (7, "https://example.com/a", "x" * 100),
    (3, "https://example.com/b\r\nWARC-Type: revisit", "x" * 100),
    (3, "https://example.com/b\r\nWARC-Type: revisit", "x" * 100),
    (None, "https://example.com/ü c", "x" * 100),
    (4, None, "y" * 99),
    (5, "", "y" * 99),
    (-6, None, "é" * 50),
    (0, None, "é" * 50),
    (8, None, None),
    (9, None, ""),
    (10, None, "\r\n\r\n" + EMBEDDED_WARC_RECORD.decode() * 40),
    (11, None, EMBEDDED_WARC_RECORD.decode().removesuffix("\r\n\r\n")),
    (
        12,
        "https://example.com/" + "long" * 2000,
        generate_text(Random(1), 3000) + "\x00\r\n\r\n",
    ),
]


@pytest.mark.parametrize(
    ("gzip_level", "split_bytes"), [(None, 2500), (1, 1 << 20)], ids=["plain", "gzip"]
)
def test_edge_case_pages_round_trip_with_revisit_records(
    spark, tmp_path, gzip_level, split_bytes
):
    pages = table(spark, PAGES, PAGE_SCHEMA)
    extended_df = with_extra_columns(pages, "digest", "payload", "original_id")
    archives = write_archives(
        extended_df,
        str(tmp_path / "a b%20"),
        CAPTURED_AT,
        gzip_level,
        archive_bytes=1000,
    )
    assert archives.count() > 3
    expected = run_sql(WARC_PAGE_INDEX, pages=pages.toArrow())
    assert to_multiset(
        index_pages(read_archives(archives, split_bytes))
    ) == to_multiset(expected)


def test_writes_standard_warc_and_rejects_overwrite(spark, tmp_path):
    pages = table(spark, PAGES[:1], PAGE_SCHEMA)
    content = gzip.decompress(
        Path(
            write_archives(pages, str(tmp_path), CAPTURED_AT).first().path
        ).read_bytes()
    )
    assert content.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert (
        b"\r\nWARC-Date: 2024-04-01T00:00:00Z\r\nWARC-Target-URI: https://example.com/a\r\n"
        in content
    )
    assert content.endswith(b"Content-Length: 100\r\n\r\n" + b"x" * 100 + b"\r\n\r\n")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_archives(pages, str(tmp_path), CAPTURED_AT)


@pytest.mark.parametrize(
    ("name", "gzip_level"), [("one 1+1.warc", None), ("two.warc.gz", 0)]
)
def test_ignores_records_embedded_in_payloads_across_splits(
    spark, tmp_path, name, gzip_level
):
    embedded = format_record({"WARC-Type": "resource"}, b"inner", gzip_level)
    payloads = [embedded * copies for copies in (0, 30, 1, 0, 12)] + [
        embedded * 3 + embedded[:-4],
        b"WARC/1.1\r\n\x1f\x8b\x08",
    ]
    records = [
        format_record({"WARC-Type": "resource"}, payload, gzip_level)
        for payload in payloads
    ]
    (tmp_path / name).write_bytes(b"".join(records))
    (tmp_path / "empty.warc").touch()

    actual = read_archives(list_archives(spark, str(tmp_path)), split_bytes=211).select(
        "offset", "payload"
    )
    assert sorted(actual.collect()) == [
        (len(b"".join(records[:i])), payload) for i, payload in enumerate(payloads)
    ]


def test_corrupt_archive_raises_if_strict_and_returns_valid_prefix_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc").write_bytes(
        EMBEDDED_WARC_RECORD * 2 + EMBEDDED_WARC_RECORD[:-9] + EMBEDDED_WARC_RECORD * 3
    )
    (tmp_path / "headless.warc").write_bytes(b"junk" + EMBEDDED_WARC_RECORD)
    archives = list_archives(spark, str(tmp_path))
    assert sorted(
        row.offset for row in read_archives(archives, 200, strict=False).collect()
    ) == [0, len(EMBEDDED_WARC_RECORD)]
    with pytest.raises(
        PythonException,
        match=f"no whole record starts at offset {2 * len(EMBEDDED_WARC_RECORD)}",
    ):
        read_archives(archives.where("path LIKE '%cut.warc'")).collect()


def test_parses_folded_and_case_insensitive_headers():
    header = (
        b"WARC/1.0\r\nwarc-TYPE:warcinfo\r\nNote: one\r\n\t two\r\ncontent-length: 2"
    )
    record = parse_record(header + b"\r\n\r\nhi\r\n\r\n")
    assert (record.headers["warc-type"], record.headers["note"], record.payload) == (
        "warcinfo",
        "one two",
        b"hi",
    )
    with pytest.raises(ValueError, match="gzip member for each"):
        parse_record(EMBEDDED_WARC_RECORD * 2)


def test_empty_input_writes_no_archives(spark, tmp_path):
    archives = write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path), CAPTURED_AT)
    assert archives.isEmpty() and index_pages(read_archives(archives)).isEmpty()


def test_warc_round_trip_query_matches_reference_sql(spark, medium_dir, sample):
    assert to_multiset(queries.warc_round_trip(spark, medium_dir)) == to_multiset(
        run_sql(WARC_PAGE_INDEX, pages=sample("pages"))
    )
