"""Raw source table definitions for a text corpus."""

from tallyfold.sources.raw import Source

DOCUMENTS = Source(
    "documents",
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
)

# Evaluation items, which must not appear in training data.
BENCHMARK = Source("benchmark", "item_id BIGINT, text STRING")

# Binary labels (0 or 1) for a subset of the documents.
LABELS = Source("labels", "doc_id BIGINT, quality INT, toxic INT")

PAGES = Source("pages", "page_id BIGINT, url STRING, html STRING")

EMBEDDINGS = Source("embeddings", "vec_id BIGINT, embedding ARRAY<DOUBLE>")
