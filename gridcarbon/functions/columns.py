"""Column expressions shared by every job.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of region, fuel, name and owner text:
# the plain space and the no-break space U+00A0.
TRIM_CHARS = " \u00a0"

# Placeholder used for a NULL part of a surrogate key, so that NULL and an
# empty string give different keys.
NULL_KEY_PART = "_null_"



def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Trim spaces and no-break spaces from both ends."""
    return F.trim(col(c), F.lit(TRIM_CHARS))


def normalise_region(c: str | Column) -> Column:
    """Region code as one key: trimmed and upper-cased."""
    return F.upper(clean_text(c))


def normalise_fuel(c: str | Column) -> Column:
    """Fuel name as one key: trimmed and lower-cased."""
    return F.lower(clean_text(c))


def kwh_to_mwh(c: str | Column) -> Column:
    return col(c).cast("double") / F.lit(1000.0)


def utc_date(c: str | Column) -> Column:
    """UTC calendar date of a naive UTC timestamp."""
    return F.to_date(col(c))


def _key_part(c: str | Column) -> Column:
    # A naive timestamp cast to text is 'yyyy-MM-dd HH:mm:ss[.ffffff]' with
    # no time zone involved (formatting functions would go through the
    # session zone and shift stamps that fall in a daylight-saving gap).
    return F.coalesce(col(c).cast("string"), F.lit(NULL_KEY_PART))


def surrogate_key(*parts: str | Column) -> Column:
    """Stable non-NULL key: MD5 of the parts as text, joined by ``-``.

    NULL parts become a placeholder so that they still count; timestamps
    must be naive (TIMESTAMP_NTZ) so the key does not depend on settings.
    """
    return F.md5(F.concat_ws("-", *[_key_part(c) for c in parts]))


def complete_or_null(aggregate: Column, witness: str | Column) -> Column:
    """Publish ``aggregate`` only when ``witness`` is non-NULL in every row."""
    return F.when(F.count(col(witness)) == F.count(F.lit(1)), aggregate)


def conditional_sum(value: str | Column, flag: str | Column) -> Column:
    """Sum of ``value`` over rows where ``flag`` holds; other rows add 0."""
    return F.sum(F.when(col(flag), col(value)).otherwise(F.lit(0.0)))


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator, NULL when either is NULL or the divisor is 0."""
    return F.try_divide(col(numerator), col(denominator))


def weighted_mean(value: str | Column, weight: str | Column) -> Column:
    """Ratio of sums: sum(value * weight) / sum(weight); NULL at zero weight."""
    return safe_ratio(F.sum(col(value) * col(weight)), F.sum(col(weight)))


def round_half_away(c: str | Column, places: int = 2) -> Column:
    """Round half away from zero to ``places`` decimals; NULL stays NULL.

    Scales, rounds to an integer and scales back, so a double that sits just
    below a half in binary (7.165 is 7.16499...) rounds down, as its exact
    value says.
    """
    scale = float(10 ** places)
    return F.round(col(c) * F.lit(scale), 0) / F.lit(scale)


def floats_close(a: str | Column, b: str | Column, rel_tol: float = 1e-12,
                 abs_tol: float = 1e-9) -> Column:
    """True when both are NULL or |a-b| <= max(rel_tol*max(|a|,|b|), abs_tol).

    A NULL against a number is not close.
    """
    a, b = col(a), col(b)
    tol = F.greatest(F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b)), F.lit(abs_tol))
    close = F.abs(a - b) <= tol
    return (a.isNull() & b.isNull()) | F.coalesce(close, F.lit(False))


def ntz(text: str) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.lit(text).cast("timestamp_ntz")
