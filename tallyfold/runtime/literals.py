"""Build small DataFrames from literal values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Like `createDataFrame`, but embed rows as plan literals to avoid starting a Python worker."""
    structs = array(*(struct(*map(lit, row)) for row in rows))
    typed_structs = structs.cast(ArrayType(StructType.fromDDL(schema)))
    return spark.range(1, numPartitions=1).select(inline(typed_structs))
