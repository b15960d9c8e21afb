"""veloflow: bike-share trip loading and reporting on Spark.

Monthly trip archives are unpacked and parsed on Spark, deduplicated, merged
insert-only into a day-partitioned Parquet trip table, and summarised by a set
of report, quality, station, graph, streaming and model jobs.  Every job is a
plain function over DataFrames; the ``jobs`` module binds each one to the
tables of a data folder.
"""

__all__ = ["schema", "session", "tables"]
