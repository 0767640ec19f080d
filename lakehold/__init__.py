"""lakehold: a PySpark library that turns periodic landing files into clean, queryable tables.

Layers:

* ``sources``   -- list landing zones, read drifted Parquet files as one table, read and write
                   stored tables, parse object listings and fetch logs.
* ``functions`` -- column-level building blocks: name normalisation, data-quality rules,
                   period and duration expressions.
* ``operators`` -- DataFrame -> DataFrame steps: conform, check, split, aggregate, approximate,
                   graph and learning analyses, landing fetch.
* ``plans``     -- jobs that chain operators and sinks (raw, clean, gold, extract) and the
                   taxi-trip preset with one entry point per report.
* ``streaming`` -- Structured Streaming versions of the ingest and aggregate jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
