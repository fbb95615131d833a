"""A hand-worked board: ties, a NULL score, a month gap, threshold edges and
an unchanged snapshot. Raw lines are curated date by date, then published."""

from __future__ import annotations

import pytest

from tallyrank.operators import changes, cleaning, ranking
from tallyrank.schemas import RAW_SCHEMA

# Made-up players and counters for this test.
RAW = """\
1|ana|900|2|300|60|240|40|800|4.000|20,00%|21.600|6 horas|20240131
1|ana|500|1|100|20|100|10|300|2.000|15,00%|9.000|2 horas y 30 minutos|20240310
1|ana|2.000|5|700|100|400|120|1.500|6.000|25,00%|54.000|10 horas|20240331
2|fede|800|1|250|10|200|15|500|2.500|20,00%|16.200|9 horas|20240331
1|ana|600|1|200|40|120|30|500|2.000|25,00%|15.000|3 horas y 45 minutos|20240405
1|beto|600|5|300|0|150|20|400|2.000|20,00%|18.000|5 horas|20240410
1|gabi|330|0|165|0|330|0|100|1.000|10,00%|9.900|5 horas y 30 minutos|20240412
1|ana|3.120|13|1.560|240|600|300|3.000|10.000|30,00%|187.200|1 día y 2 horas|20240415
2|dani|720|3|360|0|0|10|200|1.000|20,00%|21.600|6 horas|20240415
3|beto|600|5|300|0|150|20|400|2.000|20,00%|18.000|5 horas|20240415
4|caro|600|5|300|0|150|20|400|2.000|20,00%|18.000|5 horas|20240415
5|eli|590|9|500|50|50|90|900|1.000|90,00%|40.000|4 horas y 59 minutos|20240415
"""

EXPECTED = {
    # player: (position, wins/h, points/min, kills/min, kda, dps, accuracy, headshot, score, updated, avg hours)
    "ana": (1, 0.5, 2.0, 1.0, 3.0, 2.0, 30.0, 3.0, 5.75, 20240415, 13.5),
    "beto": (2, 1.0, 2.0, 1.0, 2.0, 1.0, 20.0, 1.0, 3.55, 20240415, 5.0),
    "caro": (2, 1.0, 2.0, 1.0, 2.0, 1.0, 20.0, 1.0, 3.55, 20240415, 5.0),
    "gabi": (4, 0.0, 1.0, 0.5, 0.5, 0.5, 10.0, 0.0, 1.125, 20240415, 5.0),
    "dani": (5, 0.5, 2.0, 1.0, None, 1.0, 20.0, 1.0, None, 20240415, 6.0),
}

ANA_HISTORY = {
    "kda_mes_1": 2.0, "kda_mes_2": 1.5, "kda_mes_3": 0.0,
    "dps_mes_1": 1.5, "dps_mes_2": 1.0, "dps_mes_3": 0.0,
    "efectividad_disparos_mes_1": 25.0, "efectividad_disparos_mes_2": 20.0, "efectividad_disparos_mes_3": 0.0,
    "efectividad_headshots_mes1": 2.0, "efectividad_headshots_mes2": 1.0, "efectividad_headshots_mes3": 0.0,
}


@pytest.fixture(scope="module")
def curated(spark):
    rows = [tuple(line.split("|")) for line in RAW.strip().splitlines()]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    return changes.first_seen_states(cleaning.typed_snapshots(raw))


def test_unchanged_snapshot_is_not_curated(curated):
    assert curated.count() == 11
    assert curated.where("nickname = 'beto'").count() == 1


@pytest.mark.parametrize("compat", [False, True])
def test_modes_agree_on_golden_lines(spark, compat):
    rows = [tuple(line.split("|")) for line in RAW.strip().splitlines()]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    got = sorted(cleaning.typed_snapshots(raw, compat=compat).collect())
    want = sorted(cleaning.typed_snapshots(raw).collect())
    assert got == want


def test_serving_columns(curated):
    board = ranking.serving_table(curated, "2024-04-16").collect()
    assert [r.nombre_jugador for r in board] == ["ana", "beto", "caro", "gabi", "dani"]
    for r in board:
        want = EXPECTED[r.nombre_jugador]
        got = (
            r.position, r.partidas_ganadas_por_hora, r.puntos_por_minuto, r.kills_por_minuto, r.kda, r.dps,
            r.efectividad_disparos, r.efectividad_headshots, r.calificacion, r.fecha_actualizacion,
            r.avg_horas_jugadas_ult_mes,
        )
        assert got == want, r.nombre_jugador
        history = {k: getattr(r, k) for k in ANA_HISTORY}
        if r.nombre_jugador == "ana":
            assert history == ANA_HISTORY
        else:
            assert set(history.values()) == {0.0}


def test_history_slots_skip_empty_month(curated):
    slots = ranking.recency_slots(curated, "2024-04-16").where("nombre_jugador = 'ana'").collect()
    assert sorted((s.slot, s.periodo, s.fecha_proceso) for s in slots) == [
        (1, 202403, 20240331), (2, 202401, 20240131)
    ]


def test_average_hours_closed_form_matches_increments(curated):
    inc = ranking.hours_increments(curated, "2024-04-16").collect()
    avg = {r.nombre_jugador: r.avg_horas_jugadas_ult_mes for r in ranking.average_hours(curated, "2024-04-16").collect()}
    by_player = {}
    for r in inc:
        by_player.setdefault(r.nombre_jugador, []).append(r.increment)
    for name, gains in by_player.items():
        assert avg[name] == round(sum(gains) / len(gains) + 1e-12, 2)
