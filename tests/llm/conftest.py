"""Fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import as_on_a_cluster


@pytest.fixture
def spread_out(spark):
    with as_on_a_cluster(spark):
        yield


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_texts(sample_documents):
    return [(row["doc_id"], row["text"]) for row in sample_documents]
