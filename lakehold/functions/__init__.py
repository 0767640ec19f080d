"""Column-level building blocks shared by operators, jobs and streams."""

from lakehold.functions.names import normalize_name, normalize_columns
from lakehold.functions.periods import (
    derive_partitions,
    duration_seconds,
    month_start,
    whole_second_span,
)
from lakehold.functions.rules import (
    Rule,
    any_violation,
    failures_array,
    failures_string,
    max_duration,
    not_null,
    ordered,
    positive,
    status,
)

__all__ = [
    "Rule",
    "any_violation",
    "derive_partitions",
    "duration_seconds",
    "failures_array",
    "failures_string",
    "max_duration",
    "month_start",
    "normalize_columns",
    "normalize_name",
    "not_null",
    "ordered",
    "positive",
    "status",
    "whole_second_span",
]
