"""Test data builders for source rows. All names, IDs and hosts in the tests are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfold.sources.raw import (
    ERASURE_REQUESTS,
    GAME_DETAILS,
    GAMES,
    PLAYER_SEASONS,
    SITE_EVENTS,
    TEXT_EVENTS,
)


def jan(day: int) -> date:
    """Return the given day in January 2023."""
    return date(2023, 1, day)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_hit(
    user_id: int | None,
    timestamp: str | date | None,
    received: str | None = None,
    **overrides,
) -> dict:
    """Build a site_events row. The received time defaults to the event time."""
    return {
        "user_id": user_id,
        "event_time": timestamp and datetime.fromisoformat(str(timestamp)),
        "received_at": datetime.fromisoformat(
            str(received or timestamp or "2023-01-15")
        ),
        "host": "shop.example",
        "url": "/",
        **overrides,
    }


def game(
    game_id: int, on: str, home: int | None = 10, visitor: int | None = 20, **overrides
) -> dict:
    """Build a games row."""
    return {
        "game_id": game_id,
        "game_date_est": date.fromisoformat(on),
        "season": 2021,
        "home_team_id": home,
        "visitor_team_id": visitor,
        **overrides,
    }


def make_game_detail(
    game_id: int,
    team_id: int | None,
    player_id: int | None,
    load_time: str = "2021-12-01",
    **overrides,
) -> dict:
    """Build a game_details row."""
    ids = {"game_id": game_id, "team_id": team_id, "player_id": player_id}
    return {**ids, "loaded_at": datetime.fromisoformat(load_time), **overrides}


def report(
    name: str, season: int, pts: float | None, on: str | None = None, **overrides
) -> dict:
    """Build a player_seasons row. The report date defaults to June 1 of the following year."""
    reported_on = date.fromisoformat(on) if on else date(season + 1, 6, 1)
    return {
        "player_name": name,
        "season": season,
        "pts": pts,
        "reported_on": reported_on,
        **overrides,
    }


def erasure_requests(*requests: tuple[int | None, date]) -> list[dict]:
    """Build erasure_requests rows from (user ID, request date) pairs."""
    return [
        {"request_id": -i, "user_id": user_id, "requested_on": requested_on}
        for i, (user_id, requested_on) in enumerate(requests, start=1)
    ]


def write_sources(
    output_dir: Path, rows: Mapping[str, Sequence[dict]], base_dir: Path | None = None
) -> str:
    """Write all sources as Parquet, including any rows in `base_dir`. Omitted columns are null."""
    for source in (
        SITE_EVENTS,
        TEXT_EVENTS,
        GAMES,
        GAME_DETAILS,
        PLAYER_SEASONS,
        ERASURE_REQUESTS,
    ):
        file_name = f"{source.name}.parquet"
        schema = to_arrow_schema(StructType.fromDDL(source.schema))
        parts = [pa.Table.from_pylist(list(rows.get(source.name, ())), schema)]
        if base_dir is not None:
            parts.append(pq.read_table(base_dir / file_name).cast(schema))
        pq.write_table(pa.concat_tables(parts), output_dir / file_name)
    return str(output_dir)
