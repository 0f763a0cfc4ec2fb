"""DuckDB reference queries for the individual steps of the fact load."""

NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
TRIMMED_MIN_PLAYED = "trim(min_played, ' ')"

MINUTES = f"""
CASE WHEN regexp_full_match({TRIMMED_MIN_PLAYED}, '{NUMBER_PATTERN}:{NUMBER_PATTERN}')
    THEN regexp_extract({TRIMMED_MIN_PLAYED}, '^[^:]+')::DOUBLE + regexp_extract({TRIMMED_MIN_PLAYED}, '[^:]+$')::DOUBLE / 60
    WHEN regexp_full_match({TRIMMED_MIN_PLAYED}, '{NUMBER_PATTERN}:?') THEN rtrim({TRIMMED_MIN_PLAYED}, ':')::DOUBLE END
"""

ABSENCE_FLAGS = """
comment_text LIKE '%DNP%' IS TRUE AS did_not_play,
comment_text LIKE '%DND%' IS TRUE AS did_not_dress,
comment_text LIKE '%NWT%' IS TRUE AS not_with_team
"""

DEDUPLICATED_HEADERS = (
    "SELECT DISTINCT ON (game_id) * FROM games ORDER BY ALL NULLS LAST"
)

RAW_LINES = "SELECT * FROM game_details"

DEDUPLICATED_LINES = """
SELECT DISTINCT ON (game_id, team_id, player_id) * FROM game_details ORDER BY ALL NULLS LAST
"""

DATED_LINES = (
    f"SELECT * FROM game_details JOIN ({DEDUPLICATED_HEADERS}) USING (game_id)"
)

LINE_VENUES = f"""
SELECT game_id, team_id, player_id, home_team_id, team_id = home_team_id AS is_playing_at_home
FROM ({DATED_LINES})
"""

LINE_ABSENCES = f"""
SELECT game_id, team_id, player_id, comment_text, {ABSENCE_FLAGS} FROM game_details
"""

LINE_MINUTES = f"""
SELECT game_id, team_id, player_id, min_played, {MINUTES} AS minutes FROM game_details
"""

TEAM_BENCHING_RATES = f"""
SELECT team_id, count(*) AS row_count, count(*) FILTER (did_not_play) AS flagged_count,
    avg(did_not_play::INT) AS flagged_rate
FROM ({LINE_ABSENCES})
GROUP BY team_id
"""
