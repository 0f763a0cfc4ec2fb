"""Streaming load of box-score lines into the game details fact table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyfold.operators.facts import dedup_first, enrich_details
from tallyfold.operators.joins import broadcast_if_small, null_safe_join
from tallyfold.operators.quality import find_key_violations, tag_key_problems
from tallyfold.operators.selection import collect_periods
from tallyfold.plans.games.facts import to_fact_rows, deduplicate_game_headers
from tallyfold.plans.games.model import (
    FACT_KEY,
    FCT_GAME_DETAILS,
    GAME_KEY,
    GAME_DETAIL_KEY,
    REJECTED_GAME_DETAILS,
)
from tallyfold.runtime.scratch import Interim, checkpoint_to_files
from tallyfold.sources.raw import GAME_DETAILS, GAMES
from tallyfold.sources.spec import TableSpec
from tallyfold.sources.warehouse import Warehouse
from tallyfold.streaming.live import BatchLog, StreamingEntityTable
from tallyfold.streaming.replay import replay

_HEADER_COLUMNS = ("game_date_est", "season", "home_team_id")
_FACT_KEY_OF_LINE = ("game_date_est", "team_id", "player_id")

SURVIVING_LINES = TableSpec(
    "surviving_game_details",
    f"{GAME_DETAILS.schema}, game_date_est DATE, season INT, home_team_id BIGINT",
    key=("game_date_est", *GAME_DETAIL_KEY),
    nullable_key=True,
)


class StreamingGameFacts(StreamingEntityTable):
    """Maintain `fct_game_details` and its rejects so they match a full load after every batch.

    A new line can supersede a stored version or share a fact key with another game on the same
    date. Deduplicated lines are therefore kept in a separate table, from which only the fact keys
    affected by a batch are recomputed. A fact removed by a key collision gets a `withdrawn`
    tombstone. Duplicates and collisions are detected from keys alone, so lines with neither are
    written without another shuffle. `games` is a static table of game headers.
    """

    source = GAME_DETAILS
    spec = replace(
        FCT_GAME_DETAILS, schema=f"{FCT_GAME_DETAILS.schema}, withdrawn BOOLEAN"
    )
    entity = FACT_KEY

    def __init__(self, warehouse: Warehouse, games: DataFrame, fold_after: int = 16):
        super().__init__(warehouse, fold_after)
        self.headers = checkpoint_to_files(deduplicate_game_headers(games))
        self.lines = BatchLog(warehouse, SURVIVING_LINES, GAME_DETAIL_KEY, fold_after)
        reject_key = (*FACT_KEY, "dim_game_id")
        self.rejects = BatchLog(
            warehouse, REJECTED_GAME_DETAILS, reject_key, fold_after
        )

    def changes(self, source_stream: DataFrame) -> DataFrame:
        return source_stream

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into all three tables. Safe to retry after a partial write."""
        self._store_lines(batch, batch_id)
        self._store_facts(to_fact_rows(self.lines.table.snapshot(batch_id)), batch_id)

    def read(self) -> DataFrame:
        """Return the current facts, excluding tombstones."""
        return super().read().filter(~col("withdrawn")).drop("withdrawn")

    def _store_lines(self, batch: DataFrame, batch_id: int) -> None:
        """Write the deduplicated lines, new or existing, for every fact key in the batch."""
        if not self.lines.table.exists():
            self.lines.table.create()
        spark = self.warehouse.spark
        key = _FACT_KEY_OF_LINE
        with Interim(spark) as line_cache, Interim(spark) as key_cache:
            deduped = dedup_first(batch, GAME_DETAIL_KEY)
            incoming = line_cache.hold(
                enrich_details(deduped, self.headers, GAME_KEY, _HEADER_COLUMNS)
            )
            date_filter = col("game_date_est").isin(
                collect_periods(incoming, "game_date_est")
            )
            existing = self.lines.table.read().filter(date_filter).drop("batch")
            incoming_keys = incoming.select(*key).distinct().hint("merge")
            overlap = null_safe_join(
                existing.select(*key), incoming_keys, key, "left_semi"
            )
            matched_keys = broadcast_if_small(key_cache.hold(overlap.distinct()))
            matched = null_safe_join(
                existing.unionByName(incoming), matched_keys, key, "left_semi"
            )
            unmatched = null_safe_join(incoming, matched_keys, key, "left_anti")
            self.lines.put(
                unmatched.unionByName(dedup_first(matched, GAME_DETAIL_KEY)), batch_id
            )

    def _store_facts(self, facts: DataFrame, batch_id: int) -> None:
        """Write a batch's fact rows, routing key violations to the rejects table."""
        with Interim(self.warehouse.spark) as key_cache:
            violations = find_key_violations(facts, FACT_KEY).select(*FACT_KEY)
            invalid_keys = broadcast_if_small(key_cache.hold(violations))
            rejected = null_safe_join(facts, invalid_keys, FACT_KEY, "left_semi")
            self.rejects.put(tag_key_problems(rejected, FACT_KEY), batch_id)

            duplicates = self.rejects.table.snapshot(batch_id).filter(
                "problem = 'duplicate_key'"
            )
            tombstones = duplicates.dropDuplicates(list(FACT_KEY)).withColumn(
                "withdrawn", lit(True)
            )
            valid = null_safe_join(facts, invalid_keys, FACT_KEY, "left_anti")
            active = valid.withColumn("withdrawn", lit(False))
            self.log.put(active.union(tombstones.select(*active.columns)), batch_id)


def stream_game_fact(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream box-score lines into the fact table and return the updated table."""
    streaming_table = StreamingGameFacts(
        Warehouse(spark, warehouse_dir), GAMES.read(spark, source_dir)
    )
    return replay(streaming_table, source_dir)
