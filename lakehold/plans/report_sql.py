"""SQL stating what the reports return, for checking them with another engine.

Each ``<report>.sql`` file in the ``sql/`` folder beside a report's module (``lakehold.plans``
or ``lakehold.streaming``) is the final query of one report; the trip reports build on the
common table expressions of ``plans/sql/trips_base.sql`` and the listing reports on
``plans/sql/landing_objects_base.sql``.  The SQL reads the source tables under their own names (the five
monthly trip tables, ``landing_objects``, ``fetch_attempts``) and is written for DuckDB.
"""

from __future__ import annotations

from importlib import resources

_TRIP_BASE = "trips_base"
_OBJECTS_BASE = "landing_objects_base"
_OBJECT_REPORTS = {"discover_landing_files", "landing_pending", "landing_gaps",
                   "orphan_temp_files"}
_STANDALONE = {"landing_gate", "fetch_file_outcomes", "fetch_error_stats", "fetch_run_durations",
               "bronze_ingest", "revenue_breakdown_by_month", "landed_file_audit",
               "repeated_trips_by_month"}


_PACKAGES = ("lakehold.plans", "lakehold.streaming")


def _read(name: str) -> str:
    for package in _PACKAGES:
        path = resources.files(package).joinpath("sql", f"{name}.sql")
        if path.is_file():
            return path.read_text()
    raise KeyError(f"no SQL for report {name!r}")


def report_sql(report: str) -> str:
    """The complete SQL of one report."""
    body = _read(report)
    if report in _STANDALONE:
        return body
    base = _OBJECTS_BASE if report in _OBJECT_REPORTS else _TRIP_BASE
    return _read(base) + "\n" + body


def available() -> list[str]:
    """Reports that have SQL of their own."""
    names = [p.name[:-4] for package in _PACKAGES
             for p in resources.files(package).joinpath("sql").iterdir()
             if p.name.endswith(".sql")]
    return sorted(n for n in names if n not in (_TRIP_BASE, _OBJECTS_BASE))
