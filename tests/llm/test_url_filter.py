"""Tests for URL rules, and for the language models against a reference. All hosts are made up."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tallyfold.llm.queries import URL_RULES
from tallyfold.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tallyfold.llm.url_model import TrainingConfig, fit_url_model
from tests.builders import make_df
from tests.compare import get_executed_plan, collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns


def make_urls_df(spark, urls):
    return make_df(spark, "url STRING", zip(urls))


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "http://A.Example.ORG/es/1?x=/y": ("a.example.org", "/es/1", "example.org/es/"),
        "http://example.org/en/12#://z": ("example.org", "/en/12", "example.org/en/1"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/"),
        "http://example.org": ("example.org", "", None),
        "http://example.org:80/": ("example.org:80", "/", None),
        "://com/de/\nÄ🙂": ("com", "/de/\nÄ🙂", "com/de/"),
        "x://Ä.telecom?/fr/": ("Ä.telecom", "", None),
        "http://a.com/fr/"
        + "x" * 100_000: ("a.com", "/fr/" + "x" * 100_000, "com/fr/"),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages = with_conflicting_columns(
        make_urls_df(spark, [*expected] * 2), "host", "verdict", "url_key", "ratio"
    )
    rows = classify_urls(pages, URL_RULES).collect()
    assert len(rows) == 2 * len(expected) == 2 * len(set(rows))
    verdicts = {rule.pattern: [rule.verdict] for rule in URL_RULES} | {
        None: [ALLOW, BLOCK]
    }
    for row in rows:
        assert (row.host, row.path, row.rule) == expected[row.url]
        assert row.verdict in verdicts[row.rule] and row.ratio == row.url_key == "mine"


def test_unmatched_urls_are_classified_like_similar_matched_urls(spark):
    rng = random.Random(0)
    topics = {
        ALLOW: ["library", "museum", "garden", "school"],
        BLOCK: ["casino", "pills", "jackpot"],
    }

    def make_url(verdict, domain):
        name, page = ("-".join(rng.choices(topics[verdict], k=2)) for _ in range(2))
        return f"https://{name}.{domain}/{page}/{rng.randrange(9999)}"

    matched = [make_url(ALLOW, "good.test") for _ in range(300)]
    matched += [make_url(BLOCK, "bad.test") for _ in range(100)]
    unmatched = {
        make_url(verdict, "other.example"): verdict for verdict in [ALLOW, BLOCK] * 50
    }
    rules = [UrlRule(ALLOW, "good.test/"), UrlRule(BLOCK, "bad.test/")]
    classified = classify_urls(make_urls_df(spark, [*matched, *unmatched]), rules)
    assert not any(
        keyword in get_executed_plan(classified)
        for keyword in ("Python", "Pandas", "Arrow")
    )
    assert (
        dict(collect_sorted_rows(classified.where("rule IS NULL"), "url", "verdict"))
        == unmatched
    )


@pytest.mark.parametrize("broadcast_grams", [8, 1000])
def test_log_likelihood_ratio_matches_witten_bell_reference(spark, broadcast_grams):
    training_urls = {False: ["abab", "abc🙂"], True: ["bca", "cc"]}

    def log_likelihood(url, examples):
        next_char_counts = defaultdict(Counter)
        for padded in (f"\2\2{example}\3" for example in examples):
            for i in range(2, len(padded)):
                for length in range(3):
                    next_char_counts[padded[i - length : i]][padded[i]] += 1
        padded, total = f"\2\2{url}\3", 0
        for i in range(2, len(padded)):
            prob = 1 / 256
            for counts in filter(
                None, (next_char_counts[padded[i - length : i]] for length in range(3))
            ):
                prob = (counts[padded[i]] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
            total += math.log(prob)
        return total / (len(url) + 1)

    rows = [(url, rejected) for rejected, urls in training_urls.items() for url in urls]
    config = TrainingConfig(
        order=2, min_count=1, held_out=0, broadcast_grams=broadcast_grams
    )
    model = fit_url_model(make_df(spark, "url STRING, rejected BOOLEAN", rows), config)
    urls = ["abc", "c🙂z", "", "ab" * 20]
    expected = [
        log_likelihood(url, training_urls[True])
        - log_likelihood(url, training_urls[False])
        for url in urls
    ]
    ratios = [
        ratio
        for (ratio,) in collect_sorted_rows(
            model.score(make_urls_df(spark, urls)), "ratio"
        )
    ]
    assert ratios == pytest.approx(sorted(expected))


def test_blocks_on_tied_rules_and_allows_without_rules(spark):
    pages = make_urls_df(spark, ["http://a.b/cd"])
    tied_rules = [UrlRule(ALLOW, "a.b/"), UrlRule(BLOCK, "b/cd")]
    assert collect_sorted_rows(classify_urls(pages, tied_rules), "rule", "verdict") == [
        ("b/cd", BLOCK)
    ]
    assert collect_sorted_rows(classify_urls(pages, []), "rule", "verdict") == [
        (None, ALLOW)
    ]
