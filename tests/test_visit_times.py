"""Vital signs during visits and waiting times, against nested loops in plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from sentinela.operators.quantiles import LOWER_MIDDLE, MEDIAN, UPPER_MIDDLE, values_at_ranks
from sentinela.plans import vitals, visits
from sentinela.sources.tables import read_table

VISITS = ("id_atendimento long, fk_pessoa long, data string, chegou string, triagem_horario string, sala_de_espera string, "
          "consultorio_horario string, saida string, temperatura_paciente double, oximetria_paciente double, fk_upa int")


def _clock(text):
    try:
        return dt.datetime.strptime(text, "%H:%M:%S" if len(text) > 5 else "%H:%M").time()
    except (TypeError, ValueError):
        return None


def _period(row):
    start, end = _clock(row.chegou), _clock(row.saida)
    if row.data is None:
        return None, None
    day = dt.date.fromisoformat(row.data)
    start, end = (c and dt.datetime.combine(day, c) for c in (start, end))
    return start, end + dt.timedelta(days=1) if start and end and end < start else end


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_visit_vitals_equal_a_nested_loop(spark, request, tables):
    root = request.getfixturevalue(tables)
    table, readings = read_table(spark, root, "visits"), read_table(spark, root, "readings")
    points = defaultdict(list)
    for r in vitals.vital_readings(readings).collect():
        points[r.fk_paciente].append((r.t, r.fk_sensor, r.v))
    want = {}
    for row in table.where("fk_pessoa IS NOT NULL").collect():
        start, end = _period(row)
        inside = [p for p in points[row.fk_pessoa] if start and end and start <= p[0] <= end]
        want[row.id_atendimento] = (row.fk_pessoa, start, end, len(inside), *(
            [float(sum(own)) / len(own) if (own := [v for _, s, v in inside if s == sensor]) else None for sensor in (4, 3)]
        ), row.temperatura_paciente, row.oximetria_paciente)
    got = visits.visit_vitals(table, readings).collect()
    assert {r.id_atendimento: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    assert tables == "odd" or any(w[3] for w in want.values())


def test_overlapping_visits_share_readings(spark):
    """Two visits at once, one past midnight; readings at both edges and one second outside (made up)."""
    rows = [
        (1, 7, "2026-04-01", "23:30", None, None, None, "00:10:00", 36.0, 990.0, 1),
        (2, 7, "2026-04-01", "22:00:00", None, None, None, "23:45:00", None, None, 2),
        (3, 7, "2026-04-02", "00:10:01", None, None, None, None, None, None, 2),
        (4, None, "2026-04-01", "00:00:00", None, None, None, "23:59:59", None, None, 2),
    ]
    times = ["2026-04-01T23:30:00", "2026-04-02T00:10:00", "2026-04-02T00:10:01", "2026-04-01T23:45:00"]
    readings = spark.createDataFrame([(t, "37.5", 4, 9, 7) for t in times], "data_hora string, valor string, fk_sensor int, fk_upa int, fk_paciente long")
    table = spark.createDataFrame(rows, VISITS)
    got = visits.visit_vitals(table.union(table), readings)
    assert sorted((r.id_atendimento, r.leituras) for r in got.collect()) == [(1, 3), (2, 2), (3, 0)]


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_wait_times_equal_sorted_lists(spark, request, tables):
    table = read_table(spark, request.getfixturevalue(tables), "visits")
    sites = {r.id_atendimento: r.fk_upa for r in visits.trusted_visits(table).collect()}
    waits = defaultdict(list)
    for row in {r.id_atendimento: r for r in table.collect()}.values():
        for stage, (start, end) in visits.WAITS.items():
            a, b = _clock(row[start]), _clock(row[end])
            if a and b and row.data:
                seconds = (b.hour - a.hour) * 3600 + (b.minute - a.minute) * 60 + b.second - a.second
                waits[sites[row.id_atendimento], dt.date.fromisoformat(row.data), stage].append(seconds % 86400)
    want = {k: (len(v), median(v) / 60, sorted(v)[math.ceil(len(v) * 0.9) - 1] / 60) for k, v in waits.items()}
    got = {(r.fk_upa, r.data, r.etapa): (r.esperas, r.mediana_min, r.p90_min) for r in visits.visit_wait_times(table).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_quantiles_of_groups_cut_over_partitions(spark):
    """One group with most rows, one value with most of those, a null group, and nulls among the values."""
    rng = random.Random(1)
    rows = [(rng.choice(["a", "a", "a", "b", None]), rng.choice([None, 5, rng.randrange(1000)])) for _ in range(3000)] + [("c", None), ("d", 1)]
    df = spark.createDataFrame(rows, "g string, x int").repartition(7)
    found = values_at_ranks(df, ["g"], "x", MEDIAN | {"most": lambda n: n})
    groups = defaultdict(list)
    for g, x in rows:
        if x is not None:
            groups[g].append(x)
    got = {r.g: (r.n, (r[LOWER_MIDDLE] + r[UPPER_MIDDLE]) / 2, r.most) for r in found.collect()}
    assert got == {g: (len(v), median(v), max(v)) for g, v in groups.items()}
    assert values_at_ranks(df, [], "x", MEDIAN).select("n").head()[0] == sum(map(len, groups.values()))
    assert values_at_ranks(df.where(F.lit(False)), ["g"], "x", MEDIAN).count() == 0
