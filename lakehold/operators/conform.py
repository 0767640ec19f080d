"""Project raw rows onto a fixed, typed set of columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ColumnSpec:
    """Output column ``name`` taken from raw column ``source``, cast to ``dtype`` when given."""

    name: str
    source: str
    dtype: str | None = None


def conform_columns(df: DataFrame, specs: Sequence[ColumnSpec],
                    keep: Sequence[str] = ()) -> DataFrame:
    """One projection that keeps, renames and casts the listed columns and drops the rest
    (except the columns named in ``keep``, which are appended unchanged).

    Casts truncate toward zero (1.9 -> 1) and are tolerant: a value that cannot be represented
    (NaN or out of range) becomes null instead of failing the whole job.
    """
    cols = []
    for spec in specs:
        c = F.col(f"`{spec.source}`")
        if spec.dtype is not None:
            c = c.try_cast(spec.dtype)
        cols.append(c.alias(spec.name))
    return df.select(*cols, *[F.col(f"`{k}`") for k in keep])
