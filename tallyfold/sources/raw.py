"""The raw input tables and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class SchemaMismatchError(ValueError):
    """Raised when stored data does not match the declared schema."""


def scan_table(
    spark: SparkSession, location: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read `<location>/<name>.parquet`, which may be a file or a directory."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{location}/{name}.parquet")


@dataclass(frozen=True)
class Source:
    """A raw table. Unless noted, all columns are nullable and rows may be duplicated.

    `arrival` names the column holding each row's arrival time, if there is one.
    """

    name: str
    schema: str
    arrival: str | None = None

    def read(self, spark: SparkSession, source_dir: str) -> DataFrame:
        """Read the table with its declared schema."""
        return scan_table(spark, source_dir, self.name, self.schema)

    def stream(
        self, spark: SparkSession, input_dir: str, batch_bytes: int = 2**40
    ) -> DataFrame:
        """Stream Parquet files from `input_dir` in micro-batches of about `batch_bytes`."""
        return (
            spark.readStream.schema(self.schema)
            .option("maxBytesPerTrigger", batch_bytes)
            # By default, Spark skips files more than a week older than the newest file.
            .option("maxFileAge", "36500d")
            .parquet(input_dir, recursiveFileLookup=True)
        )

    def check(self, spark: SparkSession, source_dir: str) -> None:
        """Raise `SchemaMismatchError` if a declared column is missing or has the wrong type.

        A plain read is not enough, because Spark silently fills missing columns with nulls.
        """
        actual = dict(scan_table(spark, source_dir, self.name).dtypes)
        expected = {
            f.name: f.dataType.simpleString() for f in StructType.fromDDL(self.schema)
        }
        mismatches = [
            f"{name} should be {dtype} but is {actual.get(name, 'missing')}"
            for name, dtype in expected.items()
            if actual.get(name) != dtype
        ]
        if mismatches:
            raise SchemaMismatchError(f"{self.name}: {'; '.join(mismatches)}")


# Web hits. user_id is null for anonymous visitors; received_at is non-null.
SITE_EVENTS = Source(
    "site_events",
    """user_id BIGINT, event_time TIMESTAMP_NTZ, host STRING, url STRING, referrer STRING,
    received_at TIMESTAMP_NTZ""",
    arrival="received_at",
)

# Hits from a second collector that exports only strings. line_id is non-null and unique.
TEXT_EVENTS = Source(
    "text_events",
    "line_id BIGINT, user_id STRING, event_time STRING, host STRING, url STRING",
)

# Game headers. game_id, game_date_est and season are non-null.
GAMES = Source(
    "games",
    "game_id BIGINT, game_date_est DATE, season INT, home_team_id BIGINT, visitor_team_id BIGINT",
)

# Box-score lines, including duplicates and later corrections. game_id and loaded_at are non-null.
GAME_DETAILS = Source(
    "game_details",
    """game_id BIGINT, team_id BIGINT, player_id BIGINT, player_name STRING,
    start_position STRING, comment_text STRING, min_played STRING, fgm INT, fga INT, fg3m INT,
    fg3a INT, ftm INT, fta INT, oreb INT, dreb INT, reb INT, ast INT, stl INT, blk INT,
    turnovers INT, pf INT, pts INT, plus_minus INT, loaded_at TIMESTAMP_NTZ""",
    arrival="loaded_at",
)

# Season averages. player_name, season and reported_on are non-null, and rows with the same
# player_name and season are exact duplicates.
PLAYER_SEASONS = Source(
    "player_seasons",
    """player_name STRING, height STRING, college STRING, country STRING, draft_year STRING,
    draft_round STRING, draft_number STRING, season INT, gp INT, pts FLOAT, reb FLOAT,
    ast FLOAT, reported_on DATE""",
    arrival="reported_on",
)

# User data erasure requests. request_id is non-null and unique; requested_on is non-null.
ERASURE_REQUESTS = Source(
    "erasure_requests", "request_id BIGINT, user_id BIGINT, requested_on DATE"
)
