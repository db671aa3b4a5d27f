"""Jobs equal their DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import pytest

from sentinela.plans import readings, visits, vitals
from sentinela.plans.sql import statement

from .compare import assert_same

CASES = [
    (vitals.triage_mart_job, "triage_mart"),
    (vitals.patient_day_vitals_job, "vital_patient_days"),
    (readings.trusted_readings_job, "trusted_readings"),
    (readings.reading_quality_audit_job, "reading_quality_audit"),
    (readings.wide_sensor_table_job, "wide_sensor_table"),
    (visits.column_null_profile_job, "visit_column_nulls"),
    (visits.trusted_visits_job, "trusted_visits"),
]


@pytest.mark.parametrize("job,sql_name", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, medium, job, sql_name):
    assert assert_same(job(spark, medium), statement(sql_name), medium) > 0


@pytest.mark.parametrize("job,sql_name", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql_name):
    assert_same(job(spark, odd), statement(sql_name), odd)
