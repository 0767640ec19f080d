"""Column-name normalisation for landing files whose headers drift between deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame


def normalize_name(name: str) -> str:
    """Lower-case a column name and turn spaces into underscores (``VendorID`` -> ``vendorid``).

    This is deliberately not snake case: ``PULocationID`` becomes ``pulocationid``.
    """
    return name.lower().replace(" ", "_")


def duplicate_names(names: list[str]) -> list[str]:
    """Normalised names that two or more of ``names`` map to, in first-seen order."""
    seen: dict[str, int] = {}
    for name in names:
        key = normalize_name(name)
        seen[key] = seen.get(key, 0) + 1
    return [key for key, count in seen.items() if count > 1]


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every top-level column in one projection; colliding names are rejected."""
    clashes = duplicate_names(df.columns)
    if clashes:
        raise ValueError(f"columns collide after normalising names: {', '.join(clashes)}")
    return df.toDF(*[normalize_name(c) for c in df.columns])
