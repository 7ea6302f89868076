"""Serialise rows to standards-compliant JSON, preserving microsecond precision and null fields."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from drivelake.functions.numeric import finite_or_null

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def json_record(dtypes: Iterable[tuple[str, str]]) -> Column:
    """Build a struct from ``DataFrame.dtypes`` pairs. Non-finite doubles become null, as JSON cannot represent them."""
    return struct(
        *(
            finite_or_null(f"`{name}`").alias(name) if dtype == "double" else name
            for name, dtype in dtypes
        )
    )


def to_json(value: Column) -> Column:
    """Serialise a struct to a JSON string."""
    return F.to_json(value, _JSON_OPTIONS)
