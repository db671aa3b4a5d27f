"""sentinela: Spark jobs for urgent-care operations data.

Sensor readings, patient visits, check-ins, weather, public-health notifications
and online reviews are cleaned, classified, combined and summarised with the
DataFrame API.  Every job is a plain ``DataFrame -> DataFrame`` transform plus a
``*_job(spark, root)`` entry point that reads the input tables from ``root``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
