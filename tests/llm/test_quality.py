"""Tests for the quality classifier: held-out accuracy and shrinkage of site priors."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyfold.llm.quality import fit_quality_classifier, score_quality
from tallyfold.llm.tables import DOCUMENTS, LABELS
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    make_documents_df,
    with_conflicting_columns,
)

SCHEMA = "doc_id BIGINT, site STRING, section STRING, text STRING"
BORDERLINE_TEXT = "Short, odd (1)."


def good(seed):
    return " ".join(generate_words(seed, 40))


# Synthetic text, deliberately corrupted for the test.
def junk(seed):
    return "$$$ ".join(generate_words(seed, 40)).upper()


def score(docs, classifier):
    return score_quality(docs, classifier, col("site"), col("section"))


@pytest.fixture(scope="module")
def classifier(spark):
    # "grobnik" is an insult made up for the test.
    examples = [(good(i), 1, 0) for i in range(40)] + [
        (junk(i), 0, 0) for i in range(40, 100)
    ]
    examples += [(f"{good(i)} Grobnik", 1, 1) for i in range(100, 120)]
    examples += [(BORDERLINE_TEXT + " " * i, i % 2, 0) for i in range(20)] + [
        (None, None, None)
    ]
    labels = make_df(
        spark, LABELS.schema, [(i, *row[1:]) for i, row in enumerate(examples)] * 2
    )
    return fit_quality_classifier(
        make_documents_df(spark, [row[0] for row in examples]), labels
    )


def test_held_out_accuracy(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    docs = DOCUMENTS.read(spark, dataset_dir)
    labels = LABELS.read(spark, dataset_dir)
    held_out = labels.filter("doc_id % 3 = 0").toDF("doc_id", "is_good", "is_toxic")
    fitted = fit_quality_classifier(
        docs, labels.filter("doc_id % 3 != 0"), max_examples=2000
    )
    scores = score_quality(
        docs.filter("doc_id % 3 = 0"), fitted, col("source"), col("lang")
    )
    rows = collect_sorted_rows(
        scores.join(held_out, "doc_id"), "quality", "is_good", "toxic", "is_toxic"
    )
    quality, is_good, toxic, is_toxic = np.array(rows).T
    assert (quality[is_good == 1] >= 0.5).mean() > 0.98
    assert (quality[is_good == 0] < 0.5).mean() > 0.93
    # In a training set this small, most insults from rarer languages appear only a few times.
    assert toxic[is_toxic == 1].mean() > 0.88
    assert toxic[is_toxic == 0].mean() < 0.01


def test_site_priors_decide_borderline_texts_and_shrink_for_sparse_sites(
    spark, classifier
):
    groups = [("fine", "a", good, 60), ("spam", "a", junk, 60), ("new", "a", junk, 1)]
    groups += [("mixed", "news", good, 30), ("mixed", "ads", junk, 30)]
    rows = [
        (1, site, section, make_text(i))
        for site, section, make_text, n in groups
        for i in range(n)
    ]
    rows += [(0, site, section, BORDERLINE_TEXT) for site, section, _, _ in groups]
    scored = score(make_df(spark, SCHEMA, rows), classifier).filter("doc_id = 0")
    fine, ads, news, new, spam = scored.orderBy("host", "path").collect()
    assert fine.text_quality == spam.text_quality
    assert (fine.keep, news.keep, ads.keep, spam.keep) == (True, True, False, False)
    assert spam.host_quality < 0.1 < 0.3 < new.host_quality < 0.5
    assert ads.path_quality < ads.host_quality == news.host_quality < news.path_quality


def test_handles_nulls_long_texts_duplicate_rows_and_conflicting_columns(
    spark, classifier
):
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_words(0, 80_000)) + " grobnik!"]
    rows = [(i, None, None, text) for i, text in enumerate(texts)] * 2
    rows.append((None, "a", None, good(0)))
    docs = with_conflicting_columns(
        make_df(spark, SCHEMA, rows), "host", "quality", "n", "own"
    )
    result = collect_sorted_rows(
        score(docs, classifier), "doc_id", "host", "quality", "toxic", "keep"
    )
    assert result[:-1:2] == result[1::2] and len(result) == len(rows)
    assert result[:6:2] == [(i, "", 0.0, False, False) for i in range(3)]
    assert result[-2][3:] == (True, False) and result[-1][3:] == (False, True)


def test_probabilities_default_to_half_without_labels(spark):
    docs = make_df(spark, SCHEMA, [(1, "a", "b", good(0))])
    unfitted = fit_quality_classifier(docs, make_df(spark, LABELS.schema, []))
    assert collect_sorted_rows(
        score(docs, unfitted), "quality", "toxicity", "keep"
    ) == [(0.5, 0.5, True)]
