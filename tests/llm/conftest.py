"""Corpus fixtures shared across test modules."""

import math

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, write_corpus


@pytest.fixture(scope="session")
def corpus_dir(spark, data_dir, tmp_path_factory) -> str:
    """Return a directory with the smallest sample corpus plus null, empty and edge-case rows."""
    edge_cases = list(enumerate(EDGE_CASE_TEXTS * 2, start=100_000))
    invalid_vectors = [None, [None] * 64, [math.nan] * 64, [math.inf] * 64]
    vectors = [*invalid_vectors, [0.0] * 64, [0.1] * 64, [0.1] * 64]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        data_dir / "sf0.001",
        documents=edge_cases,
        benchmark=[*edge_cases[:5], (100_100, "of the")],
        labels=[(100_000, None, None), (100_001, 0, None), (-1, 1, 1)],
        pages=[(page_id, text, text) for page_id, text in edge_cases],
        embeddings=[(100_000 + 50 * i, vector) for i, vector in enumerate(vectors)],
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(autouse=True)
def small_batches(configure) -> None:
    """Force even small inputs to span multiple Arrow batches and partitions."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    configure("spark.sql.shuffle.partitions", 3)
    configure("spark.sql.leafNodeDefaultParallelism", 2)
