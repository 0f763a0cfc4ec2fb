"""Find runs of consecutive flagged rows (gaps and islands) for keys too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lag, lit, max_by, min_by


def assign_run_ids(
    df: DataFrame,
    keys: Sequence[str],
    bucket_col: str,
    order_by: str,
    flag_col: str,
    name: str,
) -> DataFrame:
    """Return the rows where `flag_col` is true, with a run ID numbered from 1 within each key.

    Rows are ordered by `bucket_col` (such as a date), then `order_by`. Together with `keys`, these
    must be non-null and uniquely identify a row. Runs are numbered within each bucket first. The
    per-key window then reads only one summary row per bucket to merge runs across boundaries.
    """
    bucket_keys = [*keys, bucket_col]
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(order_by)
    key_window = Window.partitionBy(*keys).orderBy(bucket_col)
    runs_df = (
        df.withColumn("_flag", coalesce(flag_col, lit(False)))
        .withColumn(
            "_opens", col("_flag") & ~lag("_flag", default=False).over(bucket_window)
        )
        .withColumn("_run", count_if("_opens").over(bucket_window))
    )
    continues_run = col("_starts_in_run") & lag("_ends_in_run", default=False).over(
        key_window
    )
    cumulative_runs = F.sum(col("_runs") - col("_carried_over")).over(key_window)
    offsets = (
        runs_df.groupBy(*bucket_keys)
        .agg(
            F.max("_run").alias("_runs"),
            min_by("_flag", order_by).alias("_starts_in_run"),
            max_by("_flag", order_by).alias("_ends_in_run"),
        )
        .withColumn("_carried_over", continues_run.cast("int"))
        .select(*bucket_keys, (cumulative_runs - col("_runs")).alias("_offset"))
    )
    run_id = (col("_offset") + col("_run")).cast("int")
    return (
        runs_df.filter("_flag")
        .join(offsets, bucket_keys)
        .select(*df.columns, run_id.alias(name))
    )
