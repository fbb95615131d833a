"""DuckDB statements stating what the raw-snapshot jobs return."""

from tallyrank.plans.states_sql import CURATED

RAW = (
    "position, cs_nick, points, games_won, kills, assists, deaths, hs, hits, shots, accuaracy, "
    "damage, time_played, fecha_proceso"
)


def lead_int(x: str) -> str:
    """Leading optional sign and digits after leading spaces, else 0."""
    return (
        f"(CASE WHEN ({x}) IS NULL THEN NULL ELSE coalesce(TRY_CAST(nullif("
        f"regexp_extract({x}, '^\\s*([+-]?\\d+)', 1), '') AS BIGINT), 0) END)"
    )


def counter(c: str) -> str:
    return lead_int(f"replace({c}, '.', '')")


def percent(c: str) -> str:
    t = f"translate({c}, ',%', '.')"
    return (
        f"(CASE WHEN ({c}) IS NULL THEN NULL ELSE coalesce(TRY_CAST(nullif(regexp_extract({t}, "
        f"'^\\s*([+-]?(\\d+(\\.\\d*)?|\\.\\d+))', 1), '') AS DOUBLE), 0.0) END)"
    )


def unit(c: str, word: str) -> str:
    return (
        f"(CASE WHEN ({c}) IS NULL THEN NULL ELSE coalesce(TRY_CAST(nullif("
        f"regexp_extract({c}, '(\\d+)\\s*{word}', 1), '') AS BIGINT), 0) END)"
    )


def r2(num: str, den: str) -> str:
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE CAST(sign({num}) * sign({den}) * "
        f"((200 * abs({num}) + abs({den})) // (2 * abs({den}))) AS DOUBLE) / 100 END)"
    )


SCAN_RAW_SNAPSHOTS_SQL = f"SELECT {RAW} FROM board_snapshots"

LATEST_SNAPSHOT_SQL = f"""
SELECT {RAW} FROM board_snapshots WHERE fecha_proceso = (SELECT max(fecha_proceso) FROM board_snapshots)
"""


def _counters(compat: bool) -> str:
    cols = []
    for c in ["position", "cs_nick", "points", "games_won", "kills", "assists", "deaths", "hs", "hits",
              "shots", "damage", "fecha_proceso"]:
        if c in ("cs_nick", "fecha_proceso"):
            cols.append(c)
        elif compat and c == "games_won":
            cols.append(f"{lead_int(c)} AS {c}")
        else:
            cols.append(f"{counter(c)} AS {c}")
    return "SELECT " + ", ".join(cols) + " FROM board_snapshots"


PARSE_COUNTERS_SQL = _counters(False)
PARSE_COUNTERS_COMPAT_SQL = _counters(True)

PARSE_PERCENT_SQL = f"SELECT cs_nick, fecha_proceso, accuaracy, {percent('accuaracy')} AS shot_acc_ratio FROM board_snapshots"

PARSE_DURATION_SQL = f"""
SELECT time_played, {unit('time_played', 'días?')} AS days_played, {unit('time_played', 'horas?')} AS hours_played,
       {unit('time_played', 'minutos?')} AS minutes_played
FROM (SELECT DISTINCT time_played FROM board_snapshots)
"""


def _compat_duration() -> str:
    t = "time_played"
    y = f"instr({t}, 'y')"
    comma = f"instr({t}, ',')"
    days = f"CASE WHEN instr({t}, 'día') > 0 THEN {lead_int(f'substr({t}, 1, 2)')} ELSE 0 END"
    hours = (
        f"CASE WHEN instr({t}, 'hora') > 0 THEN (CASE WHEN {comma} > 0 THEN {lead_int(f'substr({t}, {comma} + 1, 3)')} "
        f"WHEN instr({t}, 'día') > 0 THEN {lead_int(f'substr({t}, {y} + 1, 3)')} "
        f"ELSE {lead_int(f'substr({t}, 1, 2)')} END) ELSE 0 END"
    )
    minutes = (
        f"CASE WHEN instr({t}, 'minuto') > 0 THEN (CASE WHEN {y} > 0 THEN {lead_int(f'substr({t}, {y} + 1, 3)')} "
        f"ELSE {lead_int(f'substr({t}, 1, 3)')} END) ELSE 0 END"
    )

    def nn(x: str) -> str:
        return f"CAST(CASE WHEN {t} IS NULL THEN NULL ELSE ({x}) END AS BIGINT)"

    return (
        f"SELECT {t}, {nn(days)} AS days_played, {nn(hours)} AS hours_played, {nn(minutes)} AS minutes_played "
        f"FROM (SELECT DISTINCT time_played FROM board_snapshots)"
    )


PARSE_DURATION_COMPAT_SQL = _compat_duration()

_K, _A, _D = counter("kills"), counter("assists"), counter("deaths")
_HS, _SH, _DM, _HI = counter("hs"), counter("shots"), counter("damage"), counter("hits")

ADD_RATIOS_SQL = f"""
SELECT cs_nick, fecha_proceso, {r2(f'({_K} + {_A})', _D)} AS kda, {r2(f'(100 * {_HS})', _SH)} AS headshot_acc_ratio,
       {r2(_DM, _HI)} AS dmg_per_hit
FROM board_snapshots
"""

TYPED = f"""
typed AS (
  SELECT {counter('position')} AS position, cs_nick AS nickname, {counter('points')} AS points,
         {counter('games_won')} AS games_won, {_K} AS kills, {_A} AS assists, {_D} AS deaths,
         {r2(f'({_K} + {_A})', _D)} AS kda, {_HS} AS headshots, {_HI} AS hits, {_SH} AS shots,
         {percent('accuaracy')} AS shot_acc_ratio, {r2(f'(100 * {_HS})', _SH)} AS headshot_acc_ratio,
         {_DM} AS dmg_done, {r2(_DM, _HI)} AS dmg_per_hit,
         {unit('time_played', 'días?')} AS days_played, {unit('time_played', 'horas?')} AS hours_played,
         {unit('time_played', 'minutos?')} AS minutes_played, TRY_CAST(fecha_proceso AS INTEGER) AS fecha_proceso
  FROM board_snapshots
)"""

TYPED_SNAPSHOTS_SQL = f"WITH {TYPED} SELECT {CURATED} FROM typed"

CURATE_NEWEST_BATCH_SQL = f"""
WITH {TYPED}
SELECT {CURATED} FROM typed t
WHERE fecha_proceso = (SELECT max(TRY_CAST(fecha_proceso AS INTEGER)) FROM board_snapshots)
  AND NOT EXISTS (
    SELECT 1 FROM player_states p
    WHERE p.nickname = t.nickname AND p.points = t.points AND p.kills = t.kills
      AND p.assists = t.assists AND p.deaths = t.deaths)
"""

FIRST_SEEN_STATES_SQL = f"""
WITH {TYPED}
SELECT {CURATED} FROM typed t
WHERE NOT EXISTS (
    SELECT 1 FROM typed e
    WHERE e.nickname = t.nickname AND e.points = t.points AND e.kills = t.kills
      AND e.assists = t.assists AND e.deaths = t.deaths AND e.fecha_proceso < t.fecha_proceso)
"""

CATCH_UP_CURATION_SQL = f"""
WITH {TYPED}
SELECT {CURATED} FROM typed t
WHERE NOT EXISTS (
    SELECT 1 FROM typed e
    WHERE e.nickname = t.nickname AND e.points = t.points AND e.kills = t.kills
      AND e.assists = t.assists AND e.deaths = t.deaths AND e.fecha_proceso < t.fecha_proceso)
  AND NOT EXISTS (
    SELECT 1 FROM player_states p
    WHERE p.nickname = t.nickname AND p.points = t.points AND p.kills = t.kills
      AND p.assists = t.assists AND p.deaths = t.deaths)
"""

RERUN_DUPLICATES_SQL = f"""
SELECT {RAW}, CAST(count(*) AS BIGINT) AS copies FROM board_snapshots GROUP BY ALL HAVING count(*) > 1
"""

NICKNAME_COLLISIONS_SQL = """
SELECT fecha_proceso, cs_nick, CAST(count(DISTINCT position) AS BIGINT) AS lines
FROM board_snapshots GROUP BY fecha_proceso, cs_nick HAVING count(DISTINCT position) > 1
"""

ARCHIVE_CSV_SQL = f"SELECT {RAW} FROM board_snapshots"
