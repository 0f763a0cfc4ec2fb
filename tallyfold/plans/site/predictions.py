"""Churn prediction and user segmentation based on activity history."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, exists, get, lit, log1p, size

from tallyfold.functions.bits import BITMAP_WIDTH, pack_dates, count_recent_active_days
from tallyfold.functions.dates import ONE_DAY, is_in_range
from tallyfold.operators.datelist import get_datelist_as_of
from tallyfold.operators.linear import WEIGHTS_SCHEMA, fit_logistic, logistic_score
from tallyfold.operators.segments import SEGMENTS_SCHEMA, assign_segments, fit_segments
from tallyfold.plans.site.datelists import (
    get_datelists_for_range,
    get_current_datelists,
)
from tallyfold.plans.site.model import LAST_DAY
from tallyfold.runtime.scratch import checkpoint_to_files
from tallyfold.sources.spec import TableSpec
from tallyfold.sources.warehouse import Warehouse

CHURN_MODEL = TableSpec("churn_model", WEIGHTS_SCHEMA, key=("feature",))
SEGMENT_MEANS = TableSpec("segment_means", SEGMENTS_SCHEMA, key=("segment",))


def churn_prediction(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    day: date = LAST_DAY,
    horizon: int = 28,
) -> DataFrame:
    """Predict churn over the next `horizon` days for users who are monthly active on `day`.

    The model is trained on features from `horizon` days earlier, whose labels are known by `day`,
    so future activity cannot leak into a score. `churned` is the observed outcome, up to the end
    of the event log. Stored date lists are used only if they cover the full date range.
    """
    date_range = day - (horizon + BITMAP_WIDTH - 1) * ONE_DAY, day + horizon * ONE_DAY
    datelists = get_datelists_for_range(
        spark, source_dir, warehouse_dir, *date_range
    ).drop("snapshot_date")
    datelists = checkpoint_to_files(datelists)
    table = Warehouse(spark, warehouse_dir).table(CHURN_MODEL)
    training_examples = _build_churn_examples(
        get_datelist_as_of(datelists, day), day - horizon * ONE_DAY, horizon
    )
    feature_cols = training_examples.drop("user_id", "churned").columns
    table.replace(
        fit_logistic(training_examples, feature_cols, "churned", penalty=0.01)
    )
    probability = logistic_score(table.read())
    return _build_churn_examples(datelists, day, horizon).select(
        "user_id", probability.alias("churn_probability"), "churned"
    )


def user_activity_segments(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster users into four segments by active days per weekday, and store the centroids.

    The clusters are initialized from one-time, occasional, regular and habitual users.
    """

    def count_active_days(weekday: int) -> Column:
        return size(F.filter("dates_active", lambda day: F.weekday(day) == weekday))

    weekday_counts = array(*map(count_active_days, range(7))).alias("weekday_days")
    datelists = get_current_datelists(spark, source_dir, warehouse_dir)
    user_features = checkpoint_to_files(datelists.select("user_id", weekday_counts))
    table = Warehouse(spark, warehouse_dir).table(SEGMENT_MEANS)
    table.replace(fit_segments(user_features, "weekday_days", size=7, cuts=(2, 5, 15)))
    return assign_segments(user_features, "weekday_days", table.read())


def _build_churn_examples(datelists: DataFrame, day: date, horizon: int) -> DataFrame:
    """Build point-in-time features and churn labels for users who are monthly active on `day`."""
    label_window = (day + ONE_DAY, day + horizon * ONE_DAY)
    churned = ~exists(
        "dates_active", lambda active_date: is_in_range(active_date, *label_window)
    )
    snapshot = get_datelist_as_of(datelists.withColumn("churned", churned), day)
    bitmap = col("bits")
    days_inactive = datediff(lit(day), get("dates_active", 0))
    return (
        snapshot.withColumn("bits", pack_dates(col("dates_active"), day))
        .filter(bitmap != 0)
        .select(
            "user_id",
            "churned",
            days_inactive.alias("days_away"),
            log1p(days_inactive).alias("log_days_away"),
            *(
                log1p(count_recent_active_days(bitmap, n)).alias(f"log_days_in_{n}")
                for n in (7, 14, BITMAP_WIDTH)
            ),
        )
    )
