"""Column-to-column helpers used across the package."""

from gridcarbon.functions.columns import (
    TRIM_CHARS,
    clean_text,
    complete_or_null,
    conditional_sum,
    floats_close,
    kwh_to_mwh,
    normalise_fuel,
    normalise_region,
    ntz,
    round_half_away,
    safe_ratio,
    surrogate_key,
    utc_date,
    weighted_mean,
)

__all__ = [
    "TRIM_CHARS",
    "clean_text",
    "complete_or_null",
    "conditional_sum",
    "floats_close",
    "kwh_to_mwh",
    "normalise_fuel",
    "normalise_region",
    "ntz",
    "round_half_away",
    "safe_ratio",
    "surrogate_key",
    "utc_date",
    "weighted_mean",
]
