from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from ledgerwright.plans.loads import load_exports, validate_ledger
from ledgerwright.schemas import TABLE_SCHEMAS
from ledgerwright.sources.conform import SchemaError, conform_schema
from ledgerwright.sources.extracts import read_table
from ledgerwright.sources.files import remove_managed_folder
from ledgerwright.sources.tables import StoredTable
from ledgerwright.sources.workspace import (
    discarding_intermediates,
    materialize,
    shared_folder,
)
from tests.support.tables import to_multiset, write_tables


def test_conform_schema_ignores_column_case_and_trims_only_trailing_spaces(spark):
    schema = StructType().add("code", "string").add("seq", "integer")
    raw_df = spark.sql(
        r"SELECT * FROM VALUES ('07', 0, ' a\t  '), (NULL, 0, '  '), (NULL, 0, '  ') t(SEQ, x, Code)"
    )
    conformed_df = conform_schema(raw_df, schema)
    assert conformed_df.dtypes == [("code", "string"), ("seq", "int")]
    assert (
        to_multiset(conformed_df)
        == to_multiset(conform_schema(conformed_df, schema))
        == {(" a\t", 7): 1, ("", None): 2}
    )
    with pytest.raises(SchemaError, match="seq"):
        conform_schema(raw_df.drop("SEQ"), schema)


def test_validation_stores_keys_of_invalid_rows_and_rejects_type_mismatches(
    examples_dir, outputs, tmp_path
):
    validate_ledger(examples_dir, outputs, "check")
    defects_df = (
        outputs.defects.read()
        .where("check_name NOT LIKE 'repeated%'")
        .select("check_name", "invoice")
    )
    assert set(to_multiset(defects_df)) == {
        ("invoiced_undated", "1005"),
        ("unknown_status", "1006"),
        ("sold_without_unit", "1010"),
        ("malformed_account", "1012"),
        ("malformed_account", "1014"),
        ("invalid_date", "1021"),
    }

    bad_schema_dir = write_tables(tmp_path / "mistyped", {})
    all_strings_table = pa.table(
        dict.fromkeys(TABLE_SCHEMAS["invoice_headers"].names, ["1"])
    )
    pq.write_table(all_strings_table, f"{bad_schema_dir}/invoice_headers.parquet")
    with pytest.raises(SchemaError, match="invoice_ymd is string instead of int"):
        validate_ledger(bad_schema_dir, outputs, "check")


def test_reloading_exports_does_not_create_duplicates(spark, odd_dir, outputs):
    exports_df = read_table(spark, odd_dir, "line_exports")
    load_exports(exports_df.where("record_id < 100"), outputs, "first")
    loaded_df = load_exports(exports_df, outputs, "second")
    assert to_multiset(loaded_df.select("record_id")) == to_multiset(
        exports_df.select("record_id")
    )
    quarantined = to_multiset(outputs.quarantine.read().drop("reason"))
    assert quarantined and quarantined < to_multiset(exports_df)


def test_reload_with_same_tag_adds_new_records_and_reclassifies_changed_records(
    spark, outputs
):
    def load(*records):
        values_sql = ", ".join(
            f"({record_id}L, 'export.txt', '{text}')" for record_id, text in records
        )
        exports_df = spark.sql(
            f"SELECT * FROM VALUES {values_sql} AS t(record_id, file_name, record_text)"
        )
        return sorted(
            load_exports(exports_df, outputs, "today")
            .select("record_id", "reason")
            .collect()
        )

    # Both records are synthetic; the second is deliberately truncated.
    valid = "01|01|01|7|1|T|1|S1|13210|101|47110|101"
    truncated = "01|01|01|7"
    assert load((1, valid), (2, truncated), (3, valid)) == [
        (1, None),
        (2, "field_count"),
        (3, None),
    ]
    assert load((2, valid), (3, truncated), (4, valid)) == [
        (1, None),
        (2, None),
        (3, "field_count"),
        (4, None),
    ]


class TestStoredTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return StoredTable(spark, str(tmp_path / "table"), key=["id"])

    @staticmethod
    def rows(spark, values_sql):
        return spark.sql(f"SELECT * FROM VALUES {values_sql} AS t(id, value)")

    def test_failed_write_preserves_previous_version(self, spark, table):
        table.create(self.rows(spark, "(1, 'old')"), "first")
        spark.sparkContext.setLogLevel("OFF")
        with pytest.raises(PySparkException, match="broken"):
            table.replace(
                spark.range(2).selectExpr(
                    "int(id)", "string(raise_error('broken')) AS value"
                ),
                "second",
            )
        spark.sparkContext.setLogLevel("ERROR")
        assert not table.has("second") and to_multiset(table.read()) == {(1, "old"): 1}

        table.replace(table.read().selectExpr("id", "'new' AS value"), "second")
        assert to_multiset(table.read()) == {(1, "new"): 1} and to_multiset(
            table.read("first")
        ) == {(1, "old"): 1}
        assert table.superseded() == [table.versions()[0].folder]

    def test_expire_removes_only_superseded_versions_written_by_same_instance(
        self, spark, table
    ):
        StoredTable(spark, table.path).create(
            self.rows(spark, "(1, 'a')"), "by another program"
        )
        for tag in ("second", "third"):
            table.replace(self.rows(spark, "(1, 'b')"), tag)
        table.expire()
        assert [version.tag for version in table.versions()] == [
            "by another program",
            "third",
        ]

    def test_read_raises_on_missing_table_or_tag(self, spark, table):
        with pytest.raises(FileNotFoundError):
            table.read()
        table.create(self.rows(spark, "(1, 'a')"), "first")
        with pytest.raises(FileNotFoundError, match="second"):
            table.read("second")

    def test_upsert_replaces_all_rows_for_key_and_is_idempotent_per_tag(
        self, spark, table
    ):
        table.create(
            self.rows(spark, "(1, 'a'), (1, 'b'), (2, 'c'), (3, 'd')"), "start"
        )
        affected_keys_df = self.rows(spark, "(2, ''), (1, '')")
        table.upsert(
            self.rows(spark, "(1, 'e'), (4, 'f'), (4, 'g')"), "one", affected_keys_df
        )
        table.upsert(self.rows(spark, "(4, 'h')"), "two")
        table.upsert(self.rows(spark, "(3, 'replayed')"), "one")
        reopened = StoredTable(spark, table.path, table.key)
        assert to_multiset(reopened.read()) == {(1, "e"): 1, (3, "d"): 1, (4, "h"): 1}

    def test_append_is_idempotent_per_tag_and_rejects_keyed_tables(self, spark, table):
        with pytest.raises(ValueError, match="has a key"):
            table.append(self.rows(spark, "(1, 'a')"), "one")
        log = StoredTable(spark, table.path)
        for tag in ("one", "two", "one"):
            log.append(self.rows(spark, "(1, 'a')"), tag)
        assert to_multiset(log.read()) == {(1, "a"): 2} and to_multiset(
            log.read("one")
        ) == {(1, "a"): 1}

    def test_patches_are_compacted_at_patch_limit(self, spark, table, monkeypatch):
        limit = 16
        monkeypatch.setattr("ledgerwright.sources.tables.MAX_PATCHES", limit)
        for batch_id in range(limit + 2):
            table.upsert(
                self.rows(spark, f"({batch_id % 3}, {batch_id})"), f"batch-{batch_id}"
            )
        assert [version.kind for version in table.versions()][-2:] == ["full", "patch"]
        assert to_multiset(table.read()) == {
            (batch_id % 3, batch_id): 1 for batch_id in range(limit - 1, limit + 2)
        }


def test_only_intermediates_created_inside_context_are_discarded(spark):
    def input_files_exist(df):
        return all(Path(uri.removeprefix("file:")).exists() for uri in df.inputFiles())

    outer_df = materialize(spark.range(3), "kept")
    with discarding_intermediates(spark):
        inner_df = materialize(outer_df, "discarded")
        assert input_files_exist(inner_df)
    assert input_files_exist(outer_df) and not input_files_exist(inner_df)


def test_unmanaged_folder_is_not_removed(spark, tmp_path):
    with pytest.raises(PermissionError):
        remove_managed_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session({}))
