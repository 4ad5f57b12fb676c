"""Write web pages to WARC archives and read archives of any size in parallel.

A task that starts in the middle of an archive cannot distinguish a real record from one embedded in a payload. Each
task therefore only lists candidates: offsets that look like a record, paired with the offset where the next would
start. The real records are those on the chain starting at offset 0. Pointer jumping finds them in a logarithmic
number of steps: first within each split, then with joins across the splits of a file.

Tasks open archives through ``pyarrow.fs``, so the directory must be on a shared mount, HDFS or an object store.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, length

from ledgerwright.llm.tasks import map_rows
from ledgerwright.llm.warc_format import ArchiveRange, format_record
from ledgerwright.operators.joins import broadcast_if_small, join_summary
from ledgerwright.sources.workspace import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1024**3
SPLIT_BYTES = 16 * 1024**2

RECORD_SCHEMA = (
    "path string, offset long, record_type string, record_id string, url string, "
    "headers map<string, string>, http_head string, payload binary"
)

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_PUNCTUATION = "%/:=&?~#+!$,;'@()*[]"


def _resolve_path(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark-style path (not URI-escaped) to a file system and the path within it."""
    return pyarrow.fs.FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )


def _record_id(page_id: int | None, digest: bytes) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest.hex()}')}>"


def _format_page_record(page: dict, captured_at: str, gzip_level: int | None) -> bytes:
    is_revisit = page["original_id"] not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{page['digest'].hex()}",
        "WARC-Refers-To": (
            _record_id(page["original_id"], page["digest"]) if is_revisit else None
        ),
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    block = _HTTP_HEAD % len(page["payload"]) + (b"" if is_revisit else page["payload"])
    return format_record(headers, block, gzip_level)


def _with_original_page_ids(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add each page's payload, digest and, for duplicate payloads of ``min_bytes`` or more, the lowest page id."""
    payloads = pages.selectExpr(
        "page_id", "string(url)", "binary(coalesce(string(html), '')) AS payload"
    )
    payloads = payloads.withColumn("digest", expr("unhex(sha2(payload, 256))"))
    duplicates = (
        payloads.where(length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(expr("min(page_id) AS original_id"), expr("count(*) AS copies"))
        .where("copies > 1")
    )
    return payloads.join(
        broadcast_if_small(materialize(duplicates.drop("copies"), "originals")),
        "digest",
        "left",
    )


def write_archives(
    pages: DataFrame,
    directory: str,
    captured_at: datetime,
    gzip_level: int | None = 1,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``; return the ``path`` and ``size`` of each file.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is written as a response,
    and the others as revisits that reference it. Rows tied for the lowest id are all responses, and null ids sort
    last. A null ``html`` is written as an empty payload and a null ``url`` as ``about:blank``. Empty input produces
    no archives.

    Each task attempt writes its own files. Files from committed attempts are listed in ``manifest.parquet``, which is
    committed last and must not already exist; any other files in the directory are orphans.
    """
    spark = pages.sparkSession
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        file_system, fs_path = _resolve_path(directory)
        for first_page in rows:
            name = f"{uuid.uuid4().hex}.warc" + ("" if gzip_level is None else ".gz")
            file_system.create_dir(fs_path)
            with file_system.open_output_stream(
                f"{fs_path}/{name}", compression=None, buffer_size=1 << 20
            ) as file:
                size = 0
                for page in chain([first_page], rows):
                    size += file.write(_format_page_record(page, warc_date, gzip_level))
                    if size >= archive_bytes:
                        break
            yield {"path": f"{directory}/{name}", "size": size}

    manifest = map_rows(
        _with_original_page_ids(pages, min_revisit_bytes),
        write_partition,
        "path string, size long",
    )
    manifest.write.parquet(f"{directory}/manifest.parquet", mode="errorifexists")
    return spark.read.schema(manifest.schema).parquet(f"{directory}/manifest.parquet")


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """List the ``path`` and ``size`` of the archives in a directory that has no manifest."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(directory)
    )
    return files.selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS path", "length AS size"
    )


def _chain_exits(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """For each candidate in a split, return the first offset on its chain that is not a candidate in that split."""
    next_idx = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    next_idx = np.where(
        offsets[next_idx] == successors, next_idx, np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length()):
        next_idx = next_idx[next_idx]
    return successors[next_idx]


def _list_candidates(splits: Iterator[dict]) -> Iterator[dict]:
    """Yield each split's candidates. Offset 0 is always a candidate, and links to itself if no record starts there."""
    for split in splits:
        file_system, fs_path = _resolve_path(split["path"])
        with file_system.open_input_file(fs_path) as file:
            archive = ArchiveRange(file, split["start"], split["stop"])
            successors = {0: 0} if split["start"] == 0 else {}
            successors |= {
                offset: end
                for offset in archive.magic_offsets()
                if (end := archive.successor(offset))
            }
        exits = _chain_exits(
            np.fromiter(successors, np.int64),
            np.fromiter(successors.values(), np.int64),
        )
        for (offset, successor), chain_exit in zip(
            successors.items(), exits.tolist(), strict=True
        ):
            yield {
                "path": split["path"],
                "offset": offset,
                "successor": successor,
                "exit": chain_exit,
            }


def _find_reachable_ranges(candidates: DataFrame, max_splits: int) -> DataFrame:
    """Find where the chain from the start of each file enters (``offset``) and leaves (``exit``) each split.

    Each iteration marks the targets of reached offsets as reached, then doubles the length of every jump.
    """
    nodes = candidates.selectExpr(
        "path", "offset", "exit", "exit AS target", "offset = 0 AS reached"
    )
    if max_splits > 1:
        entry_points = candidates.selectExpr(
            "path", "explode(array(0L, exit)) AS offset"
        ).distinct()
        nodes = nodes.join(entry_points, ["path", "offset"], "left_semi")
    for _ in range((max_splits - 1).bit_length()):
        reached_targets = nodes.where("reached").selectExpr(
            "path", "target AS offset", "true AS marked"
        )
        next_hops = nodes.selectExpr("path", "offset AS target", "target AS further")
        joined = nodes.join(reached_targets, ["path", "offset"], "left").join(
            next_hops, ["path", "target"], "left"
        )
        # Jumps past the end get distinct negative offsets, because a shared sentinel would skew the join key.
        target_expr = "coalesce(further, -1 - offset) AS target"
        reached_expr = "coalesce(marked, reached) AS reached"
        nodes = materialize(
            joined.selectExpr("path", "offset", "exit", target_expr, reached_expr),
            "jumps",
        )
    return nodes.where("reached").select("path", "offset", "exit")


def _read_range(path: str, offset: int, stop: int, strict: bool) -> Iterator[dict]:
    file_system, fs_path = _resolve_path(path)
    with file_system.open_input_file(fs_path) as file:
        archive = ArchiveRange(file, offset, stop)
        if strict and stop < archive.size and archive.successor(stop) is None:
            raise ValueError(
                f"{path} is damaged: no whole record starts at offset {stop}"
            )
        while offset < stop:
            record, end = archive.record(offset)
            yield {
                "path": path,
                "offset": offset,
                "record_type": record.headers.get("warc-type"),
                "record_id": record.headers.get("warc-record-id"),
                "url": record.headers.get("warc-target-uri"),
            } | vars(record)
            offset = end


def read_archives(
    archives: DataFrame, split_bytes: int = SPLIT_BYTES, strict: bool = True
) -> DataFrame:
    """Read the records of the archives given by ``path`` and ``size``, either uncompressed or gzipped per record.

    Record-like bytes inside a payload are ignored. A file listed twice is read once, and an empty file yields no
    records. A file whose record chain breaks before the end raises an error if ``strict`` is set; otherwise the
    records before the break are returned.
    """
    splits = (
        archives.select("path", "size")
        .where("path IS NOT NULL AND size > 0")
        .distinct()
        .withColumn("start", expr(f"explode(sequence(0L, size - 1, {split_bytes}L))"))
        .withColumn("stop", expr(f"least(start + {split_bytes}, size)"))
    )
    n_partitions, max_start = splits.agg(
        expr("greatest(count(*), 1)"), expr("coalesce(max(start), 0)")
    ).first()
    schema = "path string, offset long, successor long, exit long"
    candidates = materialize(
        map_rows(splits.repartition(n_partitions), _list_candidates, schema),
        "candidates",
    )

    def read_partition(ranges: Iterator[dict]) -> Iterator[dict]:
        for byte_range in ranges:
            yield from _read_range(
                byte_range["path"], byte_range["offset"], byte_range["exit"], strict
            )

    ranges = _find_reachable_ranges(candidates, max_start // split_bytes + 1)
    return map_rows(
        ranges.repartition(n_partitions),
        read_partition,
        RECORD_SCHEMA,
        lambda row: len(row["payload"]),
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Index responses and revisits with the length and SHA-256 of the full payload, computed from the stored bytes.

    A revisit takes both values from the response it references, and has that page's id as ``refers_to``. All three
    are null if the response is not in ``records``.
    """
    metadata = records.where("record_type IN ('response', 'revisit')").selectExpr(
        "try_cast(headers['page-id'] AS long) AS page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
        "record_type",
        "if(record_type = 'revisit', headers['warc-refers-to'], record_id) AS response_id",
    )
    metadata = materialize(metadata, "records")
    responses = metadata.where("record_type = 'response'")
    originals = responses.selectExpr(
        "response_id", "payload_bytes", "payload_digest", "page_id AS refers_to"
    )
    revisits = metadata.where("record_type = 'revisit'").select(
        "page_id", "record_type", "response_id"
    )
    resolved = join_summary(
        revisits, originals.dropDuplicates(["response_id"]), ["response_id"], "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response_id")
