"""k-means clustering of count vectors, initialized by bucketing their totals.

Spark ML's KMeans starts from random centroids that depend on how the input is partitioned.
Rule-based initialization and integer-only sums make the segments deterministic, and the fit is
never worse than that of the initial buckets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    col,
    count,
    lit,
    transform,
    zip_with,
)

from tallyfold.functions.arrays import total
from tallyfold.runtime.literals import create_literal_df
from tallyfold.runtime.scratch import Interim

SEGMENTS_SCHEMA = (
    "segment INT, centre ARRAY<DOUBLE>, mean ARRAY<DOUBLE>, row_count BIGINT"
)


def fit_segments(
    df: DataFrame,
    vector_col: str,
    size: int,
    cuts: Sequence[int],
    tolerance: float = 0.01,
) -> DataFrame:
    """Fit k-means to `vector_col`, an array of `size` counts, first bucketing its total at `cuts`.

    Returns one row per `segment` with the centroid used to assign rows (`centre`), their `mean`
    and `row_count`. Converges once at most a `tolerance` fraction of rows is closer to another
    segment's mean. Duplicate vectors are pre-aggregated; each pass collects one row per segment.
    """
    vector = col(vector_col)
    weight = col("weight")
    aggregations = [
        array(*(F.sum(weight * vector[i]) / F.sum(weight) for i in range(size))).alias(
            "mean"
        ),
        F.sum(weight).alias("row_count"),
    ]
    reassigned = F.sum(weight * (col("segment") != col("earlier")).cast("int")).alias(
        "moved"
    )
    centroids, segment = {}, sum(
        (total(vector) >= threshold).cast("int") for threshold in cuts
    )
    with Interim(df.sparkSession) as interim:
        points = interim.hold(df.groupBy(vector_col).agg(count("*").alias("weight")))
        stats = points.groupBy(segment.alias("segment")).agg(*aggregations).collect()
        max_reassigned = tolerance * sum(row.row_count for row in stats)
        while stats:
            means = {row.segment: row.mean for row in stats}
            nearest = _nearest_segment(vector, means)
            assignments = points.withColumns({"segment": nearest, "earlier": segment})
            next_stats = (
                assignments.groupBy("segment").agg(*aggregations, reassigned).collect()
            )
            if centroids and sum(row.moved for row in next_stats) <= max_reassigned:
                break
            centroids, segment, stats = means, nearest, next_stats
    model = [
        (row.segment, centroids[row.segment], row.mean, row.row_count) for row in stats
    ]
    return create_literal_df(df.sparkSession, model, SEGMENTS_SCHEMA)


def assign_segments(df: DataFrame, vector_col: str, model: DataFrame) -> DataFrame:
    """Add each row's `segment` under a fitted model and `squared_distance` to the segment mean."""
    segments = model.collect()
    centroids = {row.segment: row.centre for row in segments}
    means = _index_by_segment({row.segment: row.mean for row in segments})
    return df.withColumn(
        "segment", _nearest_segment(col(vector_col), centroids)
    ).withColumn(
        "squared_distance", _squared_distance(col(vector_col), means[col("segment")])
    )


def _index_by_segment(vectors: Mapping[int, list[float]]) -> Column:
    """Build an array literal of vectors indexed by segment id, with null for missing segments."""
    segment_ids = range(max(vectors, default=0) + 1)
    return lit([vectors.get(i) for i in segment_ids]).cast("array<array<double>>")


def _nearest_segment(vector: Column, centroids: Mapping[int, list[float]]) -> Column:
    """Return the segment with the nearest centroid, breaking ties by lowest segment id."""
    distances = transform(
        _index_by_segment(centroids), lambda c: _squared_distance(vector, c)
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _squared_distance(left: Column, right: Column) -> Column:
    diffs = zip_with(left, right, lambda x, y: x - y)
    return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)
