"""Silences, crowding, returns and weekly opinions against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from sentinela.plans import climate, monitoring, reviews
from sentinela.sources.tables import read_table

VISITS = ("id_atendimento long, fk_pessoa long, data string, chegou string, triagem_horario string, sala_de_espera string, "
          "consultorio_horario string, saida string, temperatura_paciente double, oximetria_paciente double, fk_upa int")


@pytest.fixture(params=["small", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def _time(text):
    try:
        return dt.datetime.strptime((text or "")[:19].replace(" ", "T"), "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


@pytest.mark.parametrize("minutes", [7, 60])
def test_silences(spark, root, minutes):
    readings = read_table(spark, root, "readings")
    times = defaultdict(set)
    for r in readings.where("fk_sensor IN (1, 2)").collect():
        if _time(r.data_hora):
            times[r.fk_upa, r.fk_sensor].add(_time(r.data_hora))
    want = {
        (*device, a, b, (b - a).total_seconds() / 60)
        for device, found in times.items()
        for a, b in zip(sorted(found), sorted(found)[1:])
        if b - a > dt.timedelta(minutes=minutes)
    }
    rows = monitoring.sensor_silences(readings, minutes).collect()
    assert set(map(tuple, rows)) == want and len(rows) == len(want) > 0


def test_exactly_an_hour_is_no_silence(spark):
    """Made up: repeated times, an exact hour, and a silence over midnight."""
    times = ["2026-03-01T10:00:00", "2026-03-01 11:00:00", "2026-03-01T11:00:00", "2026-03-01T23:59:59", "2026-03-02T01:00:00", "x", None]
    readings = spark.createDataFrame([(t, 1, 4) for t in times], "data_hora string, fk_sensor int, fk_upa int")
    found = [(r.inicio.hour, r.fim.day, r.fim.hour) for r in monitoring.sensor_silences(readings).orderBy("inicio").collect()]
    assert found == [(11, 1, 23), (23, 2, 1)]


def test_crowding(spark, root):
    visits, readings, sites = (read_table(spark, root, t) for t in ("visits", "readings", "sites"))
    present = defaultdict(list)
    for r in monitoring.stays(visits).collect():
        hour = r.inicio.replace(minute=0, second=0)
        while r.fk_upa is not None and hour < r.fim and r.inicio < r.fim:
            after = hour + dt.timedelta(hours=1)
            present[r.fk_upa, hour.date(), hour.hour].append((max(r.inicio, hour), min(r.fim, after)))
            hour = after
    heads = {(r.fk_upa, r.data, r.hora): r.media_pessoas for r in climate.occupancy_hourly(readings).collect()}
    room = {r.id_upa: r.capacidade_atendimento for r in sites.collect()}
    rows = monitoring.site_crowding(visits, readings, sites).collect()
    assert len(rows) == len(present) > 0
    for r in rows:
        own = present[r.fk_upa, r.data, r.hora]
        most = max(sum(a <= t < b for a, b in own) for t, _ in own)
        assert r.presentes_max == most
        assert r.paciente_horas == pytest.approx(sum((b - a).total_seconds() for a, b in own) / 3600)
        assert r.media_camera == heads.get((r.fk_upa, r.data, r.hora)) and r.capacidade == room.get(r.fk_upa)
        assert r.lotacao == (pytest.approx(100 * most / r.capacidade) if r.capacidade else None)


def _returns(rows, hours):
    """Every pair of visits, compared in a loop."""
    latest, out = max(r.inicio for r in rows), defaultdict(Counter)
    for v in rows:
        until = v.fim + dt.timedelta(hours=hours)
        if until > latest:
            continue
        later = [(o.inicio, o.id_atendimento, o.fk_upa) for o in rows
                 if o.fk_pessoa == v.fk_pessoa and o.id_atendimento != v.id_atendimento and v.fim <= o.inicio <= until]
        week = v.fim.date() - dt.timedelta(days=v.fim.weekday())
        out[v.fk_upa, week].update(altas=1, retornos=bool(later), outra=bool(later) and min(later, key=lambda x: x[:2])[2] != v.fk_upa)
    return {k: (c["altas"], c["retornos"], c["outra"]) for k, c in out.items()}


@pytest.mark.parametrize("hours", [72, 2000])
def test_returns(spark, root, hours):
    visits = read_table(spark, root, "visits")
    rows = monitoring.stays(visits).where("fk_pessoa IS NOT NULL").collect()
    got = monitoring.patient_returns(visits, hours).collect()
    assert {(r.fk_upa, r.semana): (r.altas, r.retornos, r.retornos_outra_upa) for r in got} == _returns(rows, hours)
    assert all(r.taxa == pytest.approx(100 * r.retornos / r.altas) for r in got)


def test_returns_of_visits_without_duration(spark):
    """Made up: visits that end as they begin, several at one time, and one at the last moment that counts."""
    clocks = [("2026-04-01", "10:00", "10:00", 1), ("2026-04-01", "10:00", "10:00", 2), ("2026-04-01", "09:00", "10:00", 3),
              ("2026-04-04", "10:00", "11:00", 1), ("2026-04-20", "10:00", "11:00", 1), ("2026-04-23", "11:00:01", "12:00", 1)]
    rows = [(i, 5, day, a, None, None, None, b, None, None, site) for i, (day, a, b, site) in enumerate(clocks)]
    visits = spark.createDataFrame(rows * 2, VISITS)
    got = monitoring.patient_returns(visits).collect()
    found = {(r.fk_upa, r.semana): (r.altas, r.retornos, r.retornos_outra_upa) for r in got}
    assert found == _returns(monitoring.stays(visits).collect(), 72)
    assert found[1, dt.date(2026, 3, 30)] == (2, 1, 1) and found[1, dt.date(2026, 4, 20)] == (1, 0, 0)


def test_weekly_opinions(spark):
    """Made-up reviews and posts: a review collected twice, repeated posts, unknown labels and dates."""
    raw = spark.createDataFrame([
        ("a", "2026-03-02T00:00:00Z", "2026-03-05", 1), ("a", "2026-03-02T00:00:00Z", "2026-03-06", 5),
        ("b", "2026-03-08T23:59:59-03:00", "2026-03-09", 2), ("c", "2026-03-08", "2026-03-09", None), ("d", "soon", "2026-03-09", 5),
    ], "reviewId string, publishedAtDate string, scrapedAt string, stars int")
    posts = spark.createDataFrame([
        ("2026-03-09 10:00", "x", " Sentimento_Positivo "), ("2026-03-09 10:00", "x", " Sentimento_Positivo "),
        ("2026-03-15", "y", "sentimento_neutro"), ("2026-03-16", "z", "other"), ("2026-03-16", "z", None),
    ], "dataPublicacao string, texto string, sentimento string")
    rows = sorted(map(tuple, reviews.opinion_weekly_balance(raw, posts).collect()), key=lambda r: r[:2])
    assert rows == [
        (dt.date(2026, 3, 2), "avaliacoes", 3, 1, 1, 0, 0.0),
        (dt.date(2026, 3, 9), "postagens", 2, 1, 0, 1, 50.0),
        (dt.date(2026, 3, 16), "postagens", 2, 0, 0, 0, None),
    ]
