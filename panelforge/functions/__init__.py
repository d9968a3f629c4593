"""Scalar and aggregate column expressions used across the operators."""

from panelforge.functions.parse import (
    computed_once,
    half_even,
    json_text,
    pad_id,
    payload_object,
    payload_text,
    state_code,
    strip_space,
    to_number,
    to_timestamp_iso,
    to_whole_int,
    whole_int,
)
from panelforge.functions.stats import count_where, ols_intercept, ols_slope, pearson, safe_ratio

__all__ = [
    "computed_once",
    "count_where",
    "half_even",
    "json_text",
    "ols_intercept",
    "ols_slope",
    "pad_id",
    "payload_object",
    "payload_text",
    "pearson",
    "safe_ratio",
    "state_code",
    "strip_space",
    "to_number",
    "to_timestamp_iso",
    "to_whole_int",
    "whole_int",
]
