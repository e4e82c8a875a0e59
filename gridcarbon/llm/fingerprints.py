"""Document fingerprints by winnowing, in DataFrame functions only.

A text is lower-cased and cut into words (runs of letters and digits). Every
run of ``GRAM`` words is hashed; of every ``WINDOW`` consecutive hashes the
smallest is kept, the rightmost one when several are equal, together with
its position. Two texts that share a run of ``GRAM + WINDOW - 1`` words
therefore always share a kept hash, wherever the run stands in either text.

Each hash travels in one 64-bit integer: its upper 40 bits, then 24 bits
that fall as the position grows, so that a plain minimum also picks the
rightmost of equal hashes. Positions are given modulo 2**24 words.

Defined results: a text of fewer than ``GRAM`` words is one gram, fewer
than ``WINDOW`` grams are one window; a NULL text and a text without any
letter or digit have an empty fingerprint, and two empty fingerprints are
equal (likeness 1).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 5
WINDOW = 8
POSITION_BITS = 24
POSITION_MASK = (1 << POSITION_BITS) - 1


def with_fingerprint(df: DataFrame, text: str, into: str) -> DataFrame:
    """``df`` with column ``into``: the kept hashes of column ``text`` in text
    order, as array<struct<position: bigint, hash: bigint>>."""
    words, grams, marks = f"{into}__words", f"{into}__grams", f"{into}__marks"
    lower = F.lower(F.coalesce(F.col(text), F.lit("")))
    not_empty = F.filter(F.split(lower, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    out = df.withColumn(words, F.transform(not_empty, lambda w: F.xxhash64(w)))

    # One hash per run of GRAM words; get() is NULL past the end and NULLs
    # do not enter the hash, so a short text is hashed as it is.
    starts = F.slice(F.col(words), F.lit(1), F.greatest(F.size(words) - (GRAM - 1), F.lit(1)))

    def gram(word: Column, i: Column) -> Column:
        rest = [F.get(F.col(words), i + j) for j in range(1, GRAM)]
        upper = F.shiftleft(F.shiftright(F.xxhash64(word, *rest), POSITION_BITS), POSITION_BITS)
        return upper.bitwiseOR((F.lit(POSITION_MASK) - i.bitwiseAND(F.lit(POSITION_MASK))).cast("long"))

    out = out.withColumn(grams, F.transform(starts, gram))

    # Minimum of WINDOW neighbours by doubling: spans of 2, 4, 8 hashes.
    smallest, span = grams, 1
    while span < WINDOW:
        step = min(span, WINDOW - span)
        column = f"{into}__span{span + step}"
        out = out.withColumn(column, F.zip_with(
            F.col(smallest), F.slice(F.col(smallest), F.lit(step + 1), F.greatest(F.size(smallest), F.lit(1))),
            lambda a, b: F.least(a, b)))
        smallest, span = column, span + step
    windows = F.slice(F.col(smallest), F.lit(1), F.greatest(F.size(smallest) - (WINDOW - 1), F.lit(1)))
    out = out.withColumn(marks, F.array_distinct(windows))
    out = out.withColumn(into, F.transform(F.col(marks), lambda m: F.struct(
        (F.lit(POSITION_MASK) - m.bitwiseAND(F.lit(POSITION_MASK))).alias("position"),
        F.shiftrightunsigned(m, POSITION_BITS).alias("hash"))))
    return out.select(*df.columns, into)


def likeness(a: str, b: str) -> Column:
    """Share of the distinct hashes of two fingerprints that both hold, 0 to 1."""
    left, right = F.array_distinct(F.col(f"{a}.hash")), F.array_distinct(F.col(f"{b}.hash"))
    union = F.size(F.array_union(left, right))
    return F.when(union == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(left, right)).cast("double") / F.greatest(union, F.lit(1)))


def as_text(fingerprint: str) -> Column:
    """A fingerprint as one string: ``hash@position`` in text order."""
    return F.array_join(F.transform(F.col(fingerprint), lambda m: F.concat(
        F.lower(F.hex(m["hash"])), F.lit("@"), m["position"].cast("string"))), " ")
