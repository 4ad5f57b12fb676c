import pytest

from ledgerwright.llm.bloom import BloomFilter, anti_join_hashes
from ledgerwright.sources.workspace import materialize
from tests.support.tables import to_multiset, session_settings


@pytest.fixture(scope="module")
def hashed(spark):
    return spark.range(5000).selectExpr("id", "xxhash64(id) AS key")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(hashed):
    match_indices = BloomFilter.of(hashed.where("id < 500"), "key", log_bits=16).find(
        hashed.toArrow()["key"].to_numpy()
    )
    assert list(match_indices[:500]) == list(range(500)) and len(match_indices) < 520


@pytest.mark.parametrize("log_bits", [6, 10, 28], ids=["full", "crowded", "sparse"])
def test_anti_join_is_exact_regardless_of_filter_saturation(spark, hashed, log_bits):
    excluded_df = materialize(hashed.where("id < 500").select("key"), "unwanted")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = anti_join_hashes(hashed.union(hashed), excluded_df, "key", log_bits)
        assert to_multiset(result_df.select("id")) == {
            (row_id,): 2 for row_id in range(500, 5000)
        }
