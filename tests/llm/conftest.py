import pyarrow.parquet as pq
import pytest

from twinlane.sources.datasets import table_path


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return a mapping of ``doc_id`` to text for the sample documents."""
    rows = pq.read_table(table_path(corpus_dir, "documents")).to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}
