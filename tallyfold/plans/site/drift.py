"""Reconcile the cumulative tables with the event log, since errors propagate to later loads."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, when

from tallyfold.functions.dates import is_in_range
from tallyfold.operators.datelist import filter_events_by_date
from tallyfold.operators.metric_arrays import explode_metric_arrays
from tallyfold.plans.site.datelists import get_or_seed_snapshot
from tallyfold.plans.site.metrics import get_or_load_hit_arrays
from tallyfold.plans.site.model import FIRST_DAY, LAST_DAY, USER_KEY, USERS_CUMULATED
from tallyfold.sources.hits import EVENT_DAY, read_hits
from tallyfold.sources.warehouse import Warehouse


def activity_drift_audit(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Reconcile the stored date lists and hit arrays with the event log for each day.

    Returns the active user count from each of the three sources, plus the mismatch counts
    (`wrong_lists` and `wrong_slots`) that a repair or reload would need to correct.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    events = read_hits(spark, source_dir)
    datelists = get_or_seed_snapshot(
        warehouse.table(USERS_CUMULATED), events, first_day, last_day
    )
    daily_metrics = explode_metric_arrays(
        get_or_load_hit_arrays(spark, source_dir, warehouse.path)
    )
    activity_by_source = {
        "logged": filter_events_by_date(events, USER_KEY, EVENT_DAY).select(
            *USER_KEY, "activity_date", lit(1)
        ),
        "listed": datelists.select(*USER_KEY, explode("dates_active"), lit(1)),
        "slotted": daily_metrics.select(*USER_KEY, "adjusted_date", "metric_value"),
    }
    tagged_dfs = (
        df.toDF(*USER_KEY, "activity_date", "hits").withColumn("origin", lit(source))
        for source, df in activity_by_source.items()
    )
    hit_count_exprs = [
        F.sum(when(col("origin") == source, col("hits")).otherwise(0)).alias(source)
        for source in activity_by_source
    ]
    logged_hits = col("logged")
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .filter(
            (col("hits") != 0) & is_in_range(col("activity_date"), first_day, last_day)
        )
        .groupBy(*USER_KEY, "activity_date")
        .agg(*hit_count_exprs)
        .groupBy("activity_date")
        .agg(
            *(
                count_if(col(source) > 0).alias(f"{source}_users")
                for source in activity_by_source
            ),
            count_if((col("listed") > 0) != (logged_hits > 0)).alias("wrong_lists"),
            count_if(col("slotted") != logged_hits).alias("wrong_slots"),
        )
    )
