"""Scalar column expressions used to normalise raw values."""

from .columns import (
    EDGE_WHITESPACE_PATTERN,
    METER_TIME_PATTERN,
    clamp_output,
    correlation,
    decode_packed_time,
    knots_to_ms,
    month_label,
    nan_to_null,
    parse_meter_time,
    shift_hours,
    shift_minutes,
    trim_unicode,
    utc_literal,
    whole_hours_between,
    whole_minutes_between,
)

__all__ = [
    "EDGE_WHITESPACE_PATTERN",
    "METER_TIME_PATTERN",
    "clamp_output",
    "correlation",
    "decode_packed_time",
    "knots_to_ms",
    "month_label",
    "nan_to_null",
    "parse_meter_time",
    "shift_hours",
    "shift_minutes",
    "trim_unicode",
    "utc_literal",
    "whole_hours_between",
    "whole_minutes_between",
]
