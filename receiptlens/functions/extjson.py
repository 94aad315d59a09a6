"""Unwrapping of MongoDB-style extended JSON held as text.

Exports wrap ids as ``{"$oid": "..."}``, dates as ``{"$date": <epoch ms>}`` and
manufacturer references as ``{"$id": {"$oid": "..."}, "$ref": "..."}``. The
raw tables keep these wrappers as JSON text; the functions here read one key
out of them with JVM-side JSON functions, so they stay inside whole-stage
code generation and never leave the executor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT_TYPE = DecimalType(18, 4)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_field(c: Column | str, *keys: str) -> Column:
    """Text of the value at ``keys`` inside the JSON text ``c``.

    A string value comes back decoded, any other value as JSON text; a missing
    key, a JSON null or text that is not JSON gives NULL.
    """
    path = "$" + "".join(f"['{k}']" for k in keys)
    return F.get_json_object(_col(c), path)


def object_id(c: Column | str) -> Column:
    """``{"$oid": x}`` to ``x``."""
    return json_field(c, "$oid")


def reference_id(c: Column | str) -> Column:
    """``{"$id": {"$oid": x}, "$ref": ...}`` to ``x``."""
    return json_field(c, "$id", "$oid")


def epoch_millis_timestamp(c: Column | str) -> Column:
    """``{"$date": ms}`` to a timestamp exact to the millisecond (UTC instant)."""
    return F.timestamp_millis(json_field(c, "$date").cast("bigint"))


def _cast_or_fail(c: Column, dtype) -> Column:
    """The cast value; text that does not cast fails the job, whatever the session's ANSI mode."""
    value = c.try_cast(dtype)
    failed = F.raise_error(F.concat(F.lit("not a number that fits: "), c.cast("string"))).cast(dtype)
    return F.when(c.isNotNull() & value.isNull(), failed).otherwise(value)


def amount(c: Column | str, dtype: DecimalType = AMOUNT_TYPE) -> Column:
    """Number or numeric text to a decimal, digits past the scale rounded half up; other text fails."""
    return _cast_or_fail(_col(c), dtype)


def strict_int(c: Column | str) -> Column:
    """Integer or integer text to int; anything else fails."""
    return _cast_or_fail(_col(c), "int")


def strict_boolean(c: Column | str, what: str = "value") -> Column:
    """JSON ``true``/``false`` text to a boolean; NULL stays NULL; other text fails."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("boolean"))
        .when(c == "true", F.lit(True))
        .when(c == "false", F.lit(False))
        .otherwise(F.raise_error(F.concat(F.lit(f"{what} is not a JSON boolean: "), c)).cast("boolean"))
    )
