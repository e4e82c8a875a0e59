"""Carbon intensity of the electricity that a region uses.

Production intensity says how clean a region's own plants are. Where regions
exchange electricity, its users also burn what was burned elsewhere, and the
senders have imports of their own. Within an hour the regions therefore depend
on each other: each one's mix is its own generation and its imports, the
imports at the sender's mix. That is one linear equation for each region, and
as every region generates something, exactly one set of values satisfies all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


ROUNDS = 2000
PRECISION = 1e-14


def mix_of(own: np.ndarray, made: np.ndarray, receiver: np.ndarray, sender: np.ndarray, mwh: np.ndarray) -> np.ndarray:
    """Each region's mix, from its generation ``own`` at intensity ``made`` and
    the flows of ``mwh`` from ``sender`` to ``receiver`` (positions).

    Starting from their own plants, all regions pass on their mix again and
    again. Each round costs as much as there are flows, and what is still to
    come shrinks by at least the greatest share of imports. Only where that
    share is so near 1 that it takes too long are the equations solved at once.
    """
    total = own + np.bincount(receiver, mwh, len(own))
    share, base = mwh / total[receiver], own * made / total
    slowest = np.bincount(receiver, share, len(own)).max(initial=0.0)
    mix = made.copy()
    for _ in range(ROUNDS):
        newer = base + np.bincount(receiver, share * mix[sender], len(own))
        left = np.abs(newer - mix).max(initial=0.0) * slowest
        mix = newer
        if left <= PRECISION * np.abs(mix).max(initial=0.0) * max(1 - slowest, PRECISION):
            return mix
    flows = np.zeros((len(own), len(own)))
    np.add.at(flows, (receiver, sender), share)
    return np.linalg.solve(np.eye(len(own)) - flows, base)


def consumption_intensity(grid: DataFrame, exchanges: DataFrame) -> DataFrame:
    """One row per region and hour of ``grid``: electricity received and sent,
    and the intensity of what the region uses.

    ``grid``: the hourly grid fact. Hours without region, stamp, production
    intensity or generation above zero are left out, as their mix is unknown.
    ``exchanges``: (hour_utc, sender, receiver, mwh), several rows for a pair
    add up, and a negative amount flows the other way. Exchanges with NULLs,
    of a region with itself, or with a region left out of that hour don't count.

    The hours are solved in parallel; one holds a row per region and pair.
    """
    known = grid.where(
        "region IS NOT NULL AND hour_utc IS NOT NULL AND production_co2_kg_per_mwh IS NOT NULL AND generation_mwh > 0"
    ).select("region", "hour_utc", "generation_mwh", "production_co2_kg_per_mwh")
    flows = (exchanges.where("sender != receiver AND mwh IS NOT NULL AND hour_utc IS NOT NULL")
             .groupBy("hour_utc", "sender", "receiver").agg(F.sum("mwh").alias("mwh")))

    def solve(regions: pd.DataFrame, sent: pd.DataFrame) -> pd.DataFrame:
        place = pd.Index(regions["region"])
        ends = np.stack([place.get_indexer(sent["receiver"]), place.get_indexer(sent["sender"])])
        both = (ends >= 0).all(axis=0)
        mwh = sent["mwh"].to_numpy(dtype=float)[both]
        receiver, sender = np.where(mwh > 0, ends[:, both], ends[::-1, both])
        mwh, n = np.abs(mwh), len(place)
        mix = mix_of(regions["generation_mwh"].to_numpy(), regions["production_co2_kg_per_mwh"].to_numpy(), receiver, sender, mwh)
        return regions.assign(imported_mwh=np.bincount(receiver, mwh, n), exported_mwh=np.bincount(sender, mwh, n),
                              consumption_co2_kg_per_mwh=mix)[columns]

    columns = ["region", "hour_utc", "generation_mwh", "imported_mwh", "exported_mwh",
               "production_co2_kg_per_mwh", "consumption_co2_kg_per_mwh"]
    doubles = ", ".join(f"{c} double" for c in columns[2:])
    return known.groupBy("hour_utc").cogroup(flows.groupBy("hour_utc")).applyInPandas(
        solve, f"region string, hour_utc timestamp_ntz, {doubles}")
