"""DuckDB statements stating what the change-log jobs return."""

from tallyrank.plans.board_sql import DAY_ORDER, MINUTES, RATES, SCORE, dround, r2

CURATED = (
    "position, nickname, points, games_won, kills, assists, deaths, kda, headshots, hits, shots, "
    "shot_acc_ratio, headshot_acc_ratio, dmg_done, dmg_per_hit, days_played, hours_played, "
    "minutes_played, fecha_proceso"
)

DAYS = f"""
days AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY nickname, fecha_proceso ORDER BY {DAY_ORDER}) AS rn
    FROM player_states
  ) WHERE rn = 1
)"""

SCAN_PLAYER_STATES_SQL = f"SELECT {CURATED} FROM player_states"

DEDUPE_PLAYER_DAY_SQL = f"WITH {DAYS} SELECT {CURATED} FROM days"

LATEST_ROWS_SQL = f"""
SELECT {CURATED} FROM (
  SELECT *, max(fecha_proceso) OVER (PARTITION BY nickname) AS newest FROM player_states
) WHERE fecha_proceso = newest
"""

PERIOD_ENDS_SQL = """
SELECT nickname, CAST(fecha_proceso // 100 AS INTEGER) AS periodo, max(fecha_proceso) AS fecha_proceso
FROM player_states GROUP BY nickname, fecha_proceso // 100
"""

ADD_ELAPSED_SQL = """
SELECT position, nickname, fecha_proceso,
       CAST(days_played * 24 + hours_played AS BIGINT) AS whole_hours,
       CAST(days_played * 24 + hours_played AS DOUBLE) + CAST(minutes_played AS DOUBLE) / 60.0 AS hours_fraction,
       CAST(days_played * 1440 + hours_played * 60 + minutes_played AS BIGINT) AS total_minutes,
       CAST((days_played * 1440 + hours_played * 60 + minutes_played) * 60 AS BIGINT) AS total_seconds,
       CAST(days_played * 24 + hours_played + CASE WHEN minutes_played > 30 THEN 1 ELSE 0 END AS BIGINT) AS hours_rounded
FROM player_states
"""

ADD_RATES_SQL = f"""
SELECT position, nickname, fecha_proceso, {RATES.replace('  kda,', '')}
FROM player_states
"""

WEIGHTED_SCORE_SQL = f"""
SELECT position, nickname, fecha_proceso, {SCORE} AS score, {dround(SCORE, 3)} AS calificacion
FROM player_states
"""

_INCREMENTS = ", ".join(
    f"CAST({c} - coalesce(lag({c}) OVER w, 0) AS BIGINT) AS d_{c}"
    for c in ["points", "games_won", "kills", "assists", "deaths", "headshots", "hits", "shots", "dmg_done"]
)

STATE_INCREMENTS_SQL = f"""
WITH {DAYS}
SELECT nickname, fecha_proceso, {_INCREMENTS},
       CAST({MINUTES} - coalesce(lag({MINUTES}) OVER w, 0) AS BIGINT) AS d_minutes
FROM days
WINDOW w AS (PARTITION BY nickname, fecha_proceso // 100 ORDER BY fecha_proceso)
"""

COUNTER_RESETS_SQL = f"""
WITH {DAYS},
lagged AS (
  SELECT nickname, fecha_proceso, kills, assists, deaths, shots, {MINUTES} AS mm,
         lag(fecha_proceso) OVER w AS previous_fecha,
         lag(kills) OVER w AS p_kills, lag(assists) OVER w AS p_assists, lag(deaths) OVER w AS p_deaths,
         lag(shots) OVER w AS p_shots, lag({MINUTES}) OVER w AS p_mm
  FROM days
  WINDOW w AS (PARTITION BY nickname ORDER BY fecha_proceso)
)
SELECT nickname, fecha_proceso, previous_fecha, (fecha_proceso // 100 = previous_fecha // 100) AS same_month
FROM lagged
WHERE previous_fecha IS NOT NULL
  AND (kills < p_kills OR assists < p_assists OR deaths < p_deaths OR shots < p_shots OR mm < p_mm)
"""

MONTH_END_METRICS_SQL = f"""
SELECT nickname, CAST(periodo AS INTEGER) AS periodo, fecha_proceso, kda,
       {r2('dmg_done', '60 * ' + MINUTES)} AS dps, shot_acc_ratio, headshot_acc_ratio
FROM (
  SELECT *, fecha_proceso // 100 AS periodo,
         row_number() OVER (PARTITION BY nickname, fecha_proceso // 100 ORDER BY fecha_proceso DESC, {DAY_ORDER}) AS rn
  FROM player_states
) WHERE rn = 1
"""

MONTHLY_ACTIVE_PLAYERS_SQL = """
SELECT CAST(fecha_proceso // 100 AS INTEGER) AS periodo,
       CAST(count(DISTINCT nickname) AS BIGINT) AS players,
       CAST(count(*) AS BIGINT) AS state_rows,
       CAST(count(DISTINCT fecha_proceso) AS BIGINT) AS snapshot_days
FROM player_states GROUP BY fecha_proceso // 100
"""
