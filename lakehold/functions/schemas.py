"""Flat schemas written as ``"name type, name type, ..."`` text.

Spark's own DDL parsing needs a running session; these schemas are module constants that must
also load inside Python workers, so flat ``name type`` lists are turned into ``StructType``
directly.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "tinyint": T.ByteType(), "smallint": T.ShortType(), "int": T.IntegerType(),
    "bigint": T.LongType(), "float": T.FloatType(), "double": T.DoubleType(),
    "string": T.StringType(), "boolean": T.BooleanType(), "date": T.DateType(),
    "timestamp": T.TimestampType(), "timestamp_ntz": T.TimestampNTZType(),
    "binary": T.BinaryType(), "array<string>": T.ArrayType(T.StringType()),
}


def flat_schema(text: str) -> T.StructType:
    """A nullable ``StructType`` from ``"name type, ..."`` with the simple types above."""
    fields = []
    for part in text.split(","):
        name, dtype = part.split()
        fields.append(T.StructField(name, _TYPES[dtype.lower()], True))
    return T.StructType(fields)
