import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def given_texts(larger_dir):
    table = pq.read_table(f"{larger_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
