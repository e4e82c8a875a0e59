"""Reports and profiles over the built tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcarbon.functions.columns import clean_text, round_half_away


def emissions_report(daily: DataFrame, facilities: DataFrame) -> DataFrame:
    """Daily emissions with facility names; rows without a facility drop."""
    names = facilities.select("facility_id", clean_text("facility_name").alias("facility_name"))
    return (
        daily.join(names, on="facility_id", how="inner")
        .select(
            "facility_id", "facility_name", "date_utc", "load_mwh",
            round_half_away("estimated_production_proxy_co2_kg").alias("estimated_co2_kg"),
            round_half_away("load_weighted_co2_kg_per_mwh").alias("weighted_intensity"),
        )
        .orderBy(F.col("date_utc").asc_nulls_last(), F.col("facility_name").asc_nulls_last(),
                 F.col("facility_id").asc_nulls_last())
    )


def facility_report(daily: DataFrame) -> DataFrame:
    """Daily MWh, CO2 and intensity rounded to two places, by date and facility."""
    return daily.select(
        "facility_id", "date_utc",
        round_half_away("load_mwh").alias("mwh"),
        round_half_away("estimated_production_proxy_co2_kg").alias("estimated_co2_kg"),
        round_half_away("load_weighted_co2_kg_per_mwh").alias("kg_per_mwh"),
    ).orderBy(F.col("date_utc").asc_nulls_last(), F.col("facility_id").asc_nulls_last())


def window_report(windows: DataFrame) -> DataFrame:
    """Best start and difference to the 18:00 window, rounded, by date and region."""
    return windows.select(
        "region", "date_utc", "best_start_hour_utc",
        round_half_away("illustrative_co2_difference_kg").alias("difference_vs_18utc_kg"),
    ).orderBy(F.col("date_utc").asc_nulls_last(), F.col("region").asc_nulls_last())


def preview(df: DataFrame, order: Sequence[str], n: int, columns: Sequence[str]) -> DataFrame:
    """First ``n`` rows in ``order`` (NULLs last); planned as a top-k."""
    return (
        df.select(*columns)
        .orderBy(*[F.col(c).asc_nulls_last() for c in order])
        .limit(n)
    )


def version_timeline(history: DataFrame, key: str, value: str) -> DataFrame:
    """All versions of one key in validity order."""
    return (
        history.where(F.col(key) == F.lit(value))
        .select(key, "owner_name", "region", "valid_from", "valid_to")
        .orderBy(F.col("valid_from").asc_nulls_last())
    )


def row_counts(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Labelled row counts as one small table (a union of global counts)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("long")
        )
        for name, df in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_profile(df: DataFrame, name: str, key: str = "reading_id", ts: str = "ingested_at",
                  approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Rows, distinct keys (exact, or HyperLogLog++ within ``rsd``) and newest arrival."""
    distinct = (
        F.approx_count_distinct(key, rsd).alias("approx_distinct_reading_ids")
        if approximate
        else F.count_distinct(key).alias("distinct_reading_ids")
    )
    return df.agg(
        F.count(F.lit(1)).alias("row_count"), distinct, F.max(ts).alias("newest_ingested_at")
    ).select(F.lit(name).alias("table_name"), "*")
