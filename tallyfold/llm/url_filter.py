"""Allow or block URLs by rule, falling back to a model trained on the rule-matched URLs."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from tallyfold.llm.frames import add_struct_fields, enrich_from_lookup
from tallyfold.llm.url_model import TrainingConfig, fit_url_model, url_key

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a path prefix on a lowercase host and its subdomains, e.g. `example.org/a/`."""

    verdict: str
    pattern: str

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        domain, slash, path_prefix = self.pattern.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            slash + path_prefix
        )


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host after the first `://` up to `/`, `?` or `#`, or `""`."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the path after the host up to `?` or `#`, or `""` if there is none."""
    return _extract_url_part(url, 2)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    training_config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Classify each `url`, adding `host`, `path`, `rule`, `verdict` and `risk` columns.

    The longest matching rule takes precedence, and block rules win ties. Rule-matched URLs are the
    training examples for `url_model`, which assigns every URL a `risk` score. Unmatched URLs are
    blocked if their risk exceeds 0.5, so they are allowed when there are no blocked examples.

    All rows are returned. Null URLs are treated as empty, long URLs are not truncated, and
    duplicate rows get identical results. Other columns pass through, unless an output column of
    the same name overwrites them.
    """
    url = coalesce("url", lit(""))
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    rule_matches = [
        when(
            rule.fits(col("host"), col("path")),
            struct(lit(rule.pattern).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.pattern), rule.verdict != BLOCK)
        )
    ]
    parsed = pages.withColumns({"host": extract_host(url), "path": extract_path(url)})
    labeled = add_struct_fields(parsed, coalesce(*rule_matches, no_match))

    examples = labeled.select(
        url.alias("url"), (col("verdict") == BLOCK).alias("rejected")
    )
    scores = fit_url_model(examples.dropna(), training_config).score(examples)

    def resolve_verdict(score: Column) -> Column:
        model_verdict = when(score["risk"] > 0.5, BLOCK).otherwise(ALLOW)
        verdict = coalesce("verdict", model_verdict)
        return struct(verdict.alias("verdict"), score["risk"].alias("risk"))

    return enrich_from_lookup(
        labeled, scores.hint("rebalance"), {"url_key": url_key(url)}, resolve_verdict
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, group)
