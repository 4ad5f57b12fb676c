import pyarrow.parquet as pq
import pytest

from ledgerwright.llm.queries import MULTILINGUAL_RANKS
from ledgerwright.llm.vocabularies import resolve_tokenizer_path


@pytest.fixture(scope="session")
def ranks_path() -> str:
    return resolve_tokenizer_path(MULTILINGUAL_RANKS)


@pytest.fixture(scope="session")
def sample(medium_dir):
    """Return a function that reads a sample corpus table with PyArrow instead of Spark."""
    return lambda table_name: pq.read_table(f"{medium_dir}/{table_name}.parquet")
