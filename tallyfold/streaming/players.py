"""Streaming load of season reports into the SCD Type 2 player history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, inline, struct

from tallyfold.plans.players.history import build_scoring_scd
from tallyfold.plans.players.model import LAST_SEASON, PLAYER_KEY, PLAYERS_SCD
from tallyfold.sources.raw import PLAYER_SEASONS
from tallyfold.sources.warehouse import Warehouse
from tallyfold.streaming.live import StreamingEntityTable
from tallyfold.streaming.replay import replay


class StreamingPlayerHistory(StreamingEntityTable):
    """Maintain `players_scd` as of a fixed season.

    Reports can arrive out of order. The state holds each player's points by season, and a new
    report replaces all of that player's validity ranges at once, so ranges never overlap.
    """

    source = PLAYER_SEASONS
    spec = PLAYERS_SCD
    entity = PLAYER_KEY

    def __init__(self, warehouse: Warehouse, as_of: int = LAST_SEASON):
        super().__init__(warehouse)
        self.as_of = as_of

    def changes(self, source_stream: DataFrame) -> DataFrame:
        career = collect_set(struct("season", "pts"))
        return source_stream.groupBy(*PLAYER_KEY).agg(career.alias("career"))

    def rows(self, batch: DataFrame) -> DataFrame:
        return build_scoring_scd(
            batch.select(*PLAYER_KEY, inline("career")), self.as_of
        )


def stream_player_scd(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: int = LAST_SEASON,
) -> DataFrame:
    """Stream season reports into the SCD Type 2 history and return the updated table."""
    return replay(
        StreamingPlayerHistory(Warehouse(spark, warehouse_dir), as_of), source_dir
    )
