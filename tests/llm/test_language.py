"""Test language identification against reference n-gram counts and on held-out documents."""

import re
from collections import Counter

import pytest

from tallyfold.llm.language import identify_language, fit_language_profiles
from tallyfold.llm.queries import language_report
from tallyfold.llm.tables import DOCUMENTS
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import make_documents_df, with_conflicting_columns

SCHEMA = "doc_id BIGINT, lang STRING, text STRING"
TRAINING_TEXTS = {
    "de": "Der Hund und die Katze schlafen über dem Ofen, weil es draußen schneit.",
    "en": "The dog and the cat are sleeping over the stove, because it is snowing.",
    "ru": "Собака и кошка спят на печке, потому что идёт снег.",
}


def get_top_ngrams(text, top_k):
    padded = " " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    counts = Counter(
        padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
    )
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:top_k]


@pytest.fixture
def profiles(spark):
    rows = [(None, *example) for example in TRAINING_TEXTS.items()] + [
        (1, None, "zzz"),
        (2, "xx", None),
    ]
    return fit_language_profiles(make_df(spark, SCHEMA, rows * 2), size=80)


def test_scores_match_out_of_place_distances(spark, profiles):
    texts = ["the SNOW, the dog!", "über   die Öfen 123", "кошка", "the Katze", "a"]
    decoded_profiles = [
        [
            ngram.to_bytes(6).decode("utf-16-be").rstrip("\0")
            for ngram in profile.tolist()
        ]
        for profile in profiles.grams
    ]
    assert profiles.languages == list(TRAINING_TEXTS)
    for row in identify_language(
        make_documents_df(spark, texts), profiles, top_grams=20
    ).collect():
        ngrams = get_top_ngrams(row.text, 20)
        distances = [
            sum(
                abs(profile.index(ngram) - rank) if ngram in profile else 80
                for rank, ngram in enumerate(ngrams)
            )
            for profile in decoded_profiles
        ]
        assert row.lang_pred == profiles.languages[distances.index(min(distances))]
        assert row.score == pytest.approx(1 - min(distances) / (80 * len(ngrams)))


def test_handles_texts_without_letters_and_conflicting_columns(spark, profiles):
    docs = with_conflicting_columns(
        make_documents_df(spark, [None, "", " \n", "12 + 3", "\0", "🙂"]),
        "score",
        "gram",
    )
    result = identify_language(docs, profiles)
    assert (
        collect_sorted_rows(result, "lang_pred", "score", "gram")
        == [("und", 0.0, "mine")] * 6
    )


def test_classifies_long_text_without_truncation(spark, profiles):
    docs = make_documents_df(
        spark, [TRAINING_TEXTS["en"] * 1000 + TRAINING_TEXTS["ru"] * 20_000]
    )
    assert collect_sorted_rows(identify_language(docs, profiles), "lang_pred") == [
        ("ru",)
    ]


def test_breaks_ties_alphabetically_and_returns_und_without_profiles(spark):
    docs = make_documents_df(spark, ["same", "𠀀"])
    training_df = make_df(spark, SCHEMA, [(1, "b", "same"), (2, "a", "same")])
    assert (
        collect_sorted_rows(
            identify_language(docs, fit_language_profiles(training_df)), "lang_pred"
        )
        == [("a",)] * 2
    )
    empty_profiles = fit_language_profiles(training_df.limit(0))
    assert (
        collect_sorted_rows(
            identify_language(docs, empty_profiles), "lang_pred", "score"
        )
        == [("und", 0.0)] * 2
    )


def test_held_out_accuracy(spark, data_dir):
    source_dir = str(data_dir / "sf0.01")
    predictions = language_report(spark, source_dir).join(
        DOCUMENTS.read(spark, source_dir), "doc_id"
    )
    pairs = collect_sorted_rows(predictions.filter("held_out"), "lang", "lang_pred")
    assert len(pairs) > 250
    assert sum(label == predicted for label, predicted in pairs) / len(pairs) > 0.98
