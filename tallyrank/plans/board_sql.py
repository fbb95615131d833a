"""DuckDB statements stating what the board jobs return, over views named
after the tables. They take the run date as the day after the newest
curated snapshot, as the jobs do by default, and spell each definition out
directly (per-row lag for the hours measure, plain window ranks), so they
check the jobs' distributed plans from another angle.

Rounding: a ratio of integers is rounded half away from zero in integer
arithmetic; a double is rounded through its shortest decimal text, which is
how Spark's ROUND treats doubles.
"""

# Run parameters: snapshot date, first day of its month, and the yyyymm
# bounds of the three calendar months before it. `snap_source` yields the
# snapshot date as column fecha_proceso.
def params(snap_source: str = "player_states") -> str:
    return f"""
params AS (
  SELECT snap,
         (snap // 100) * 100 + 1 AS m0,
         ((mi - 3) // 12) * 100 + (mi - 3) % 12 + 1 AS h_first,
         ((mi - 1) // 12) * 100 + (mi - 1) % 12 + 1 AS h_last
  FROM (SELECT max(fecha_proceso) AS snap,
               (max(fecha_proceso) // 10000) * 12 + (max(fecha_proceso) // 100) % 100 - 1 AS mi
        FROM {snap_source}) t
)"""


PARAMS = params()


# One row per nickname and date: smallest position, remaining ties broken by
# the other columns in table order, NULL first.
DAY_ORDER = (
    "position NULLS FIRST, points NULLS FIRST, games_won NULLS FIRST, kills NULLS FIRST, "
    "assists NULLS FIRST, deaths NULLS FIRST, kda NULLS FIRST, headshots NULLS FIRST, "
    "hits NULLS FIRST, shots NULLS FIRST, shot_acc_ratio NULLS FIRST, headshot_acc_ratio NULLS FIRST, "
    "dmg_done NULLS FIRST, dmg_per_hit NULLS FIRST, days_played NULLS FIRST, hours_played NULLS FIRST, "
    "minutes_played NULLS FIRST"
)


def r2(num: str, den: str) -> str:
    """Exact half-away-from-zero rounding of num/den to 2 places."""
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE CAST(sign({num}) * sign({den}) * "
        f"((200 * abs({num}) + abs({den})) // (2 * abs({den}))) AS DOUBLE) / 100 END)"
    )


def dround(x: str, places: int) -> str:
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 20)), {places}) AS DOUBLE)"


MINUTES = "(days_played * 1440 + hours_played * 60 + minutes_played)"

SCORE = (
    f"((0.5 * shot_acc_ratio + 3 * headshot_acc_ratio + 10 * kda"
    f" + CAST(dmg_done AS DOUBLE) / CAST(nullif(60 * {MINUTES}, 0) AS DOUBLE)"
    f" + CAST(0.5 * points AS DOUBLE) / CAST(nullif({MINUTES}, 0) AS DOUBLE)"
    f" + CAST(0.5 * kills AS DOUBLE) / CAST(nullif({MINUTES}, 0) AS DOUBLE)) / 10)"
)

RATES = f"""
  {r2('60 * games_won', MINUTES)} AS partidas_ganadas_por_hora,
  {r2('points', MINUTES)} AS puntos_por_minuto,
  {r2('kills', MINUTES)} AS kills_por_minuto,
  kda,
  {r2('dmg_done', '60 * ' + MINUTES)} AS dps,
  {dround('shot_acc_ratio', 2)} AS efectividad_disparos,
  {dround('headshot_acc_ratio', 2)} AS efectividad_headshots"""

ELIGIBLE = """
eligible AS (
  SELECT DISTINCT nickname FROM player_states, params
  WHERE fecha_proceso BETWEEN m0 AND snap AND days_played * 24 + hours_played >= 5
)"""

# The ranking jobs see one row per nickname and date, and judge the hours by it.
RANKED = f"""
eligible AS (
  SELECT DISTINCT nickname FROM (
    SELECT nickname, days_played * 24 + hours_played AS hours,
           row_number() OVER (PARTITION BY nickname, fecha_proceso ORDER BY {DAY_ORDER}) AS rn
    FROM player_states, params WHERE fecha_proceso BETWEEN m0 AND snap
  ) WHERE rn = 1 AND hours >= 5
)"""

CURRENT_DAYS = f"""
current_days AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT player_states.*, row_number() OVER (PARTITION BY nickname, fecha_proceso ORDER BY {DAY_ORDER}) AS rn
    FROM player_states, params
    WHERE fecha_proceso BETWEEN m0 AND snap AND nickname IN (SELECT nickname FROM eligible)
  ) WHERE rn = 1
)"""

CURRENT_RANKING_SQL = f"""
WITH {PARAMS}, {RANKED}, {CURRENT_DAYS},
newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY nickname ORDER BY fecha_proceso DESC) AS rn FROM current_days
  ) WHERE rn = 1
),
scored AS (
  SELECT nickname AS nombre_jugador, {RATES}, {SCORE} AS s, fecha_proceso FROM newest
)
SELECT CAST(rank() OVER (ORDER BY s DESC NULLS LAST) AS BIGINT) AS position,
       nombre_jugador, partidas_ganadas_por_hora, puntos_por_minuto, kills_por_minuto, kda, dps,
       efectividad_disparos, efectividad_headshots,
       {dround('s', 3)} AS calificacion,
       CAST(max(fecha_proceso) OVER () AS INTEGER) AS fecha_actualizacion
FROM scored
"""

AVERAGE_HOURS_SQL = f"""
WITH {PARAMS}, {RANKED}, {CURRENT_DAYS},
gains AS (
  SELECT nickname,
         days_played * 24 + hours_played + CASE WHEN minutes_played > 30 THEN 1 ELSE 0 END
         - coalesce(lag(days_played * 24 + hours_played) OVER (PARTITION BY nickname ORDER BY fecha_proceso), 0) AS g
  FROM current_days
)
SELECT nickname AS nombre_jugador, {r2('CAST(sum(g) AS BIGINT)', 'count(*)')} AS avg_horas_jugadas_ult_mes
FROM gains GROUP BY nickname
"""

HOURS_INCREMENTS_SQL = f"""
WITH {PARAMS}, {ELIGIBLE}, {CURRENT_DAYS}
SELECT nickname AS nombre_jugador, fecha_proceso,
       CAST(days_played * 24 + hours_played + CASE WHEN minutes_played > 30 THEN 1 ELSE 0 END AS BIGINT) AS hours_rounded,
       CAST(coalesce(lag(days_played * 24 + hours_played) OVER (PARTITION BY nickname ORDER BY fecha_proceso), 0) AS BIGINT) AS previous_hours,
       CAST(days_played * 24 + hours_played + CASE WHEN minutes_played > 30 THEN 1 ELSE 0 END
            - coalesce(lag(days_played * 24 + hours_played) OVER (PARTITION BY nickname ORDER BY fecha_proceso), 0) AS BIGINT) AS increment
FROM current_days
"""

SLOTS = f"""
month_ends AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT player_states.*, fecha_proceso // 100 AS periodo,
           row_number() OVER (PARTITION BY nickname, fecha_proceso // 100 ORDER BY fecha_proceso DESC, {DAY_ORDER}) AS rn
    FROM player_states, params
    WHERE fecha_proceso // 100 BETWEEN h_first AND h_last AND nickname IN (SELECT nickname FROM eligible)
  ) WHERE rn = 1
),
slotted AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY nickname ORDER BY periodo DESC) AS INTEGER) AS slot FROM month_ends
)"""

RECENCY_SLOTS_SQL = f"""
WITH {PARAMS}, {ELIGIBLE}, {SLOTS}
SELECT e.nickname AS nombre_jugador, CAST(s.periodo AS INTEGER) AS periodo, s.fecha_proceso,
       CAST(coalesce(s.slot, 0) AS INTEGER) AS slot
FROM eligible e LEFT JOIN slotted s ON e.nickname = s.nickname
"""

HISTORY_LONG_SQL = f"""
WITH {PARAMS}, {ELIGIBLE}, {SLOTS}
SELECT nickname AS nombre_jugador, slot, CAST(periodo AS INTEGER) AS periodo, fecha_proceso, kda,
       {r2('dmg_done', '60 * ' + MINUTES)} AS dps,
       shot_acc_ratio AS efectividad_disparos, headshot_acc_ratio AS efectividad_headshots
FROM slotted
"""


def _slot(metric: str, k: int) -> str:
    return f"sum(CASE WHEN slot = {k} THEN coalesce({metric}, 0.0) ELSE 0.0 END)"


MONTHLY_HISTORY_SQL = f"""
WITH {PARAMS}, {RANKED}, {SLOTS},
vals AS (
  SELECT nickname, slot, kda, {r2('dmg_done', '60 * ' + MINUTES)} AS dps,
         shot_acc_ratio AS ed, headshot_acc_ratio AS eh
  FROM slotted
)
SELECT e.nickname AS nombre_jugador,
  {_slot('kda', 1)} AS kda_mes_1, {_slot('kda', 2)} AS kda_mes_2, {_slot('kda', 3)} AS kda_mes_3,
  {_slot('dps', 1)} AS dps_mes_1, {_slot('dps', 2)} AS dps_mes_2, {_slot('dps', 3)} AS dps_mes_3,
  {_slot('ed', 1)} AS efectividad_disparos_mes_1, {_slot('ed', 2)} AS efectividad_disparos_mes_2,
  {_slot('ed', 3)} AS efectividad_disparos_mes_3,
  {_slot('eh', 1)} AS efectividad_headshots_mes1, {_slot('eh', 2)} AS efectividad_headshots_mes2,
  {_slot('eh', 3)} AS efectividad_headshots_mes3
FROM eligible e LEFT JOIN vals v ON e.nickname = v.nickname
GROUP BY e.nickname
"""

SERVING_TABLE_SQL = f"""
SELECT cm.*, hj.avg_horas_jugadas_ult_mes,
       h.kda_mes_1, h.kda_mes_2, h.kda_mes_3, h.dps_mes_1, h.dps_mes_2, h.dps_mes_3,
       h.efectividad_disparos_mes_1, h.efectividad_disparos_mes_2, h.efectividad_disparos_mes_3,
       h.efectividad_headshots_mes1, h.efectividad_headshots_mes2, h.efectividad_headshots_mes3
FROM ({CURRENT_RANKING_SQL}) cm
JOIN ({MONTHLY_HISTORY_SQL}) h ON cm.nombre_jugador = h.nombre_jugador
JOIN ({AVERAGE_HOURS_SQL}) hj ON cm.nombre_jugador = hj.nombre_jugador
ORDER BY cm.position NULLS LAST, cm.nombre_jugador
"""

TOP_RANKED_SQL = f"""
SELECT * FROM ({CURRENT_RANKING_SQL}) WHERE position <= 100 ORDER BY position, nombre_jugador
"""

SCORE_RANK_ALL_SQL = f"""
WITH newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY nickname ORDER BY fecha_proceso DESC, {DAY_ORDER}) AS rn
    FROM player_states
  ) WHERE rn = 1
),
scored AS (SELECT nickname, fecha_proceso, {SCORE} AS score FROM newest)
SELECT CAST(rank() OVER (ORDER BY score DESC NULLS LAST) AS BIGINT) AS position, nickname, fecha_proceso, score
FROM scored
"""

ELIGIBLE_PLAYERS_SQL = f"""
WITH {PARAMS}, {ELIGIBLE}
SELECT nickname AS nombre_jugador FROM eligible
"""

KEEP_ELIGIBLE_ROWS_SQL = f"""
WITH {PARAMS}, {ELIGIBLE}
SELECT player_states.* FROM player_states, params
WHERE fecha_proceso <= snap AND nickname IN (SELECT nickname FROM eligible)
"""

FILTER_CURRENT_MONTH_SQL = f"""
WITH {PARAMS}
SELECT player_states.* FROM player_states, params WHERE fecha_proceso BETWEEN m0 AND snap
"""

REGISTER_VIEWS_SQL = f"""
WITH {PARAMS}, {RANKED}
SELECT v.view_name, CAST((SELECT count(*) FROM eligible) AS BIGINT) AS row_count
FROM (VALUES ('current_month'), ('history'), ('hjum')) v(view_name)
"""


def _ranking_before(days: int) -> str:
    """CURRENT_RANKING_SQL with the snapshot moved `days` days earlier."""
    earlier = (
        "(SELECT CAST(strftime(strptime(CAST(max(fecha_proceso) AS VARCHAR), '%Y%m%d')"
        f" - INTERVAL {days} DAY, '%Y%m%d') AS INTEGER) AS fecha_proceso FROM player_states)"
    )
    return CURRENT_RANKING_SQL.replace(PARAMS, params(earlier))


RANK_MOVEMENT_SQL = f"""
SELECT coalesce(n.nombre_jugador, b.nombre_jugador) AS nombre_jugador,
       n.position AS position_now, b.position AS position_before,
       CAST(b.position - n.position AS BIGINT) AS change
FROM ({CURRENT_RANKING_SQL}) n
FULL OUTER JOIN ({_ranking_before(7)}) b ON n.nombre_jugador = b.nombre_jugador
"""

BOARD_CHANGES_SQL = f"""
WITH new AS (SELECT nombre_jugador, position AS new_position FROM ({SERVING_TABLE_SQL})),
old AS (SELECT nombre_jugador, min(position) AS old_position FROM player_board GROUP BY nombre_jugador),
j AS (
  SELECT coalesce(o.nombre_jugador, n.nombre_jugador) AS nombre_jugador,
         o.nombre_jugador IS NOT NULL AS in_old, n.nombre_jugador IS NOT NULL AS in_new,
         o.old_position, n.new_position
  FROM old o FULL OUTER JOIN new n ON o.nombre_jugador = n.nombre_jugador
)
SELECT nombre_jugador,
       CASE WHEN NOT in_new THEN 'left' WHEN NOT in_old THEN 'entered' ELSE 'moved' END AS status,
       CAST(old_position AS BIGINT) AS old_position, CAST(new_position AS BIGINT) AS new_position
FROM j
WHERE NOT in_new OR NOT in_old OR old_position IS DISTINCT FROM new_position
"""


def _month_range(first: str, last: str) -> str:
    return f"""
WITH runs AS (
  SELECT CAST(d AS DATE) AS run_date FROM (
    SELECT unnest([r, date_trunc('month', r), date_trunc('month', r) - INTERVAL 1 DAY,
                   date_trunc('month', date_trunc('month', r) - INTERVAL 1 DAY) - INTERVAL 1 DAY]) AS d
    FROM (SELECT CAST(strptime(CAST(max(fecha_proceso) AS VARCHAR), '%Y%m%d') + INTERVAL 1 DAY AS DATE) AS r
          FROM player_states) t
  ) u
),
ranges AS (
  SELECT run_date, CAST({first} AS INTEGER) AS first_month, CAST({last} AS INTEGER) AS last_month FROM runs
)
SELECT run_date, first_month, last_month,
       CAST((SELECT count(*) FROM player_states WHERE fecha_proceso // 100 BETWEEN first_month AND last_month) AS BIGINT) AS row_count
FROM ranges
"""


def _yyyymm(d: str) -> str:
    return f"(year({d}) * 100 + month({d}))"


_SNAP_MONTH = "date_trunc('month', run_date - INTERVAL 1 DAY)"
HISTORY_MONTH_RANGE_SQL = _month_range(
    _yyyymm(f"({_SNAP_MONTH} - INTERVAL 3 MONTH)"), _yyyymm(f"({_SNAP_MONTH} - INTERVAL 1 MONTH)")
)


def _overflow_minus(n: int) -> str:
    return f"(date_trunc('month', run_date) - INTERVAL {n} MONTH + (day(run_date) - 1) * INTERVAL 1 DAY)"


HISTORY_MONTH_RANGE_COMPAT_SQL = _month_range(_yyyymm(_overflow_minus(3)), _yyyymm(_overflow_minus(1)))


def _replay() -> str:
    return f"""
WITH bounds AS (
  SELECT CAST(strptime(CAST(min(fecha_proceso) AS VARCHAR), '%Y%m%d') AS DATE) AS first_snap,
         CAST(strptime(CAST(max(fecha_proceso) AS VARCHAR), '%Y%m%d') AS DATE) AS last_snap
  FROM player_states
),
snaps AS (
  SELECT CAST(g AS DATE) AS snap_day FROM bounds, generate_series(first_snap, last_snap, INTERVAL 1 DAY) s(g)
),
runs AS (
  SELECT snap_day, CAST(strftime(snap_day, '%Y%m%d') AS INTEGER) AS snap,
         CAST(strftime(date_trunc('month', snap_day), '%Y%m%d') AS INTEGER) AS m0
  FROM snaps
),
days AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY nickname, fecha_proceso ORDER BY {DAY_ORDER}) AS rn FROM player_states
  ) WHERE rn = 1
),
eligible AS (
  SELECT DISTINCT r.snap_day, p.nickname FROM runs r JOIN player_states p
    ON p.fecha_proceso BETWEEN r.m0 AND r.snap AND p.days_played * 24 + p.hours_played >= 5
),
newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT r.snap_day, d.*, row_number() OVER (PARTITION BY r.snap_day, d.nickname ORDER BY d.fecha_proceso DESC) AS rn
    FROM runs r JOIN days d ON d.fecha_proceso BETWEEN r.m0 AND r.snap
    JOIN eligible e ON e.snap_day = r.snap_day AND e.nickname = d.nickname
  ) WHERE rn = 1
),
scored AS (
  SELECT snap_day, nickname AS nombre_jugador, {RATES}, {SCORE} AS s, fecha_proceso FROM newest
)
SELECT CAST(snap_day + INTERVAL 1 DAY AS DATE) AS run_date,
       CAST(rank() OVER (PARTITION BY snap_day ORDER BY s DESC NULLS LAST) AS BIGINT) AS position,
       nombre_jugador, partidas_ganadas_por_hora, puntos_por_minuto, kills_por_minuto, kda, dps,
       efectividad_disparos, efectividad_headshots, {dround('s', 3)} AS calificacion,
       CAST(max(fecha_proceso) OVER (PARTITION BY snap_day) AS INTEGER) AS fecha_actualizacion
FROM scored
"""


RANKING_REPLAY_SQL = _replay()
