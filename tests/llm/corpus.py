"""Builders for small test corpora. All texts, hosts and labels are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfold.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from tests.builders import make_df

TABLES = (DOCUMENTS, BENCHMARK, LABELS, PAGES, EMBEDDINGS)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "x",
    "Ünï\u00a0cödé 𝒳 語",
    "nul\x00byte",
    "12 34 -- !!",
    "z" * 70_000,
)


def generate_words(seed: int, count: int) -> list[str]:
    """Generate seeded random words that are very unlikely to repeat."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnop"
    return ["".join(rng.choices(letters, k=rng.randint(5, 12))) for _ in range(count)]


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | list[str] | None]
) -> DataFrame:
    """Create a documents DataFrame from strings or word lists, with IDs starting at 0."""
    joined = (" ".join(text) if isinstance(text, list) else text for text in texts)
    return make_df(spark, "doc_id BIGINT, text STRING", enumerate(joined))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus one whose name needs quoting, all set to the literal `mine`."""
    return df.select("*", *(lit("mine").alias(name) for name in (*names, "odd.name")))


def write_corpus(
    output_dir: Path, base_dir: Path | None = None, **rows: Iterable[tuple]
) -> str:
    """Write all corpus tables from rows keyed by table name, including any rows in `base_dir`."""
    for table in TABLES:
        file_name = f"{table.name}.parquet"
        schema = to_arrow_schema(StructType.fromDDL(table.schema))
        records = [dict(zip(schema.names, row)) for row in rows.get(table.name, ())]
        parts = [pa.Table.from_pylist(records, schema)]
        if base_dir is not None:
            parts.append(
                pq.read_table(base_dir / file_name, columns=schema.names).cast(schema)
            )
        pq.write_table(pa.concat_tables(parts), output_dir / file_name)
    return str(output_dir)
