"""Table specs for the game data model, and the codes used in box-score lines."""

from tallyfold.sources.spec import TableSpec

GAME_KEY = ("game_id",)
GAME_DETAIL_KEY = ("game_id", "team_id", "player_id")
FACT_KEY = ("dim_game_date", "dim_team_id", "dim_player_id")

# Maps each absence flag to its reason code in a box-score line's comment.
ABSENCE_CODES = {"did_not_play": "DNP", "did_not_dress": "DND", "not_with_team": "NWT"}

# Guard, forward and center.
START_POSITIONS = ("G", "F", "C")

FCT_GAME_DETAILS = TableSpec(
    "fct_game_details",
    """dim_game_date DATE, dim_season INT, dim_team_id BIGINT, dim_player_id BIGINT,
    dim_player_name STRING, dim_start_position STRING, dim_is_playing_at_home BOOLEAN,
    dim_did_not_play BOOLEAN, dim_did_not_dress BOOLEAN, dim_not_with_team BOOLEAN,
    m_minutes FLOAT, m_fgm INT, m_fga INT, m_fg3m INT, m_fg3a INT, m_ftm INT, m_fta INT,
    m_oreb INT, m_dreb INT, m_reb INT, m_ast INT, m_stl INT, m_blk INT, m_turnovers INT,
    m_pf INT, m_pts INT, m_plus_minus INT""",
    key=FACT_KEY,
    partition_by=("dim_season",),
)

REJECTED_GAME_DETAILS = TableSpec(
    "rejected_game_details",
    f"{FCT_GAME_DETAILS.schema}, dim_game_id BIGINT, problem STRING",
    key=(),
    partition_by=("dim_season",),
)
