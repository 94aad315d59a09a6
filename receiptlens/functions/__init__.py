"""Column functions: extended-JSON unwrapping, strict casts and UTC time math."""

from receiptlens.functions.extjson import (
    amount,
    epoch_millis_timestamp,
    json_field,
    object_id,
    reference_id,
    strict_boolean,
    strict_int,
)
from receiptlens.functions.timeparts import hours_between, utc_month_start, whole_days_between, whole_hours_between

__all__ = [
    "amount",
    "epoch_millis_timestamp",
    "json_field",
    "object_id",
    "reference_id",
    "strict_boolean",
    "strict_int",
    "hours_between",
    "utc_month_start",
    "whole_days_between",
    "whole_hours_between",
]
