"""The dashboard's joint publication and the scorecard of sites and days."""

from __future__ import annotations

from collections import Counter

import pytest

from sentinela.plans import checkins, climate, dashboard, vitals
from sentinela.sources.sinks import client_zone, latest, latest_together
from sentinela.sources.tables import read_table


def test_report_shows_what_readers_see(spark, small):
    report = {r.tabela: r for r in dashboard.dashboard_refresh_job(spark, small).collect()}
    tables = latest_together(spark, client_zone(spark, "dashboard"))
    assert report.keys() == tables.keys() == dashboard.TABLE_DATES.keys()
    assert all(report[name].linhas == table.count() > 0 for name, table in tables.items())
    days = [r.dia for r in tables["triage_mart"].collect() if r.dia]
    assert (report["triage_mart"].data_inicial, report["triage_mart"].data_final) == (min(days), max(days))
    assert report["monthly_mart"].data_inicial.day == 1
    empty = dashboard.publication_report({n: t.limit(0) for n, t in tables.items()}).collect()
    assert [(r.linhas, r.data_inicial) for r in empty] == [(0, None)] * 6


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_scorecard_counts_each_source(spark, request, tables):
    root = request.getfixturevalue(tables)
    card = {(r.fk_upa, r.data): r for r in dashboard.site_day_scorecard_job(spark, root).collect()}
    sources = dashboard.dashboard_tables(spark, root)
    patients, urgent, arrivals, keys = Counter(), Counter(), Counter(), set()
    for r in sources["triage_mart"].collect():
        keys.add((r.fk_upa, r.dia))
        patients[r.fk_upa, r.dia] += r.fk_paciente is not None
        urgent[r.fk_upa, r.dia] += r.fk_paciente is not None and r.classificacao.startswith("Emergência")
    for r in sources["checkin_mart"].collect():
        arrivals[r.fk_upa, r.dia] += 1
    critical = Counter((r.fk_upa, r.dia) for r in vitals.critical_patients(sources["triage_mart"]).collect() if r.fk_paciente is not None)
    people = {(r.fk_upa, r.data): r.media_pessoas for r in sources["occupancy_daily"].collect()}
    breaches = {(r.fk_upa, r.data): r.violacoes for r in climate.humidity_breaches(sources["humidity_mart"]).collect()}
    keys |= {k for k in [*arrivals, *people, *breaches] if k[1] is not None}
    assert keys <= card.keys() and len(card) == len(set(card))
    for key, r in card.items():
        assert (r.pacientes, r.emergencias, r.criticos, r.checkins) == (patients[key], urgent[key], critical[key], arrivals[key])
        assert (r.media_pessoas, r.violacoes) == (people.get(key), breaches.get(key))


def test_one_site_and_day_is_a_slice_of_all(spark, small):
    card = dashboard.site_day_scorecard_job(spark, small)
    some = card.where("nome_upa IS NOT NULL").orderBy("fk_upa", "data").head()
    part = dashboard.published_scorecard(spark, f"  {some.nome_upa.upper()} ", some.data)
    assert [r.asDict() for r in part.collect()] == [some.asDict()]
    plan = dashboard.published_scorecard(spark, day=some.data)._jdf.queryExecution().executedPlan().toString()
    assert "(data#" in plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]


def test_check_ins_are_published_with_their_misses(spark, small):
    mart = checkins.checkin_mart_job(spark, small)
    misses = latest(spark, client_zone(spark, "checkin_identity_misses"))
    assert misses.agg({"escaneamentos": "sum"}).head()[0] == checkins.scans(read_table(spark, small, "readings")).count()
    assert mart.where("nome IS NULL").count() == misses.agg({"nao_encontrados": "sum"}).head()[0]
