"""Intensity of used electricity, against hours worked out by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from gridcarbon.plans.consumption import consumption_intensity, mix_of

HOUR, LATER = dt.datetime(2026, 1, 1, 5), dt.datetime(2026, 1, 1, 6)


def used(spark, grid, exchanges):
    grid = spark.createDataFrame(grid, "region string, hour_utc timestamp_ntz, generation_mwh double, production_co2_kg_per_mwh double")
    exchanges = spark.createDataFrame(exchanges, "hour_utc timestamp_ntz, sender string, receiver string, mwh double")
    return {(r["region"], r["hour_utc"]): (r["imported_mwh"], r["exported_mwh"], r["consumption_co2_kg_per_mwh"])
            for r in consumption_intensity(grid, exchanges).collect()}


def test_imports_carry_the_mix_of_the_sender(spark):
    grid = [("A", HOUR, 100.0, 0.0), ("B", HOUR, 100.0, 300.0), ("A", LATER, 100.0, 0.0), ("B", LATER, 50.0, 300.0)]
    rows = used(spark, grid, [(HOUR, "A", "B", 60.0), (HOUR, "A", "B", 40.0)])
    assert rows[("B", HOUR)] == pytest.approx((100, 0, 150))
    # Both ways: 200 a = 100 b and 200 b = 100 * 300 + 100 a, so a = 100 and b = 200.
    rows = used(spark, grid, [(HOUR, "A", "B", 100.0), (HOUR, "B", "A", 100.0), (LATER, "A", "B", -50.0)])
    assert rows[("A", HOUR)] == pytest.approx((100, 100, 100))
    assert rows[("B", HOUR)] == pytest.approx((100, 100, 200))
    assert rows[("A", LATER)] == pytest.approx((50, 0, 100))
    assert rows[("B", LATER)] == pytest.approx((0, 50, 300))


def test_unknown_regions_and_empty_hours(spark):
    grid = [("A", HOUR, 10.0, 5.0), ("B", HOUR, 0.0, 5.0), ("C", HOUR, 10.0, None), (None, HOUR, 10.0, 5.0), ("D", None, 10.0, 5.0)]
    exchanges = [(HOUR, "B", "A", 5.0), (HOUR, "A", "A", 5.0), (HOUR, "C", "A", None), (LATER, "A", "B", 5.0), (None, "A", "B", 5.0)]
    assert used(spark, grid, exchanges) == {("A", HOUR): (0.0, 0.0, pytest.approx(5.0))}
    assert used(spark, [], exchanges) == {}


def test_many_regions_in_one_hour():
    """Ten thousand regions in a ring: a table of all pairs would take 800 MB."""
    n = 10_000
    own, made = np.linspace(1, 500, n), np.arange(n) % 900.0
    sender = np.arange(n)
    receiver, mwh = (sender + 1) % n, own * 0.4
    mix = mix_of(own, made, receiver, sender, mwh)
    total = own + np.bincount(receiver, mwh, n)
    assert mix * total == pytest.approx(own * made + np.bincount(receiver, mwh * mix[sender], n), rel=1e-12)


def test_regions_that_import_nearly_all():
    """Two regions that swap a million times what they generate."""
    ends = np.array([0, 1])
    mix = mix_of(np.array([1.0, 1.0]), np.array([0.0, 300.0]), ends, ends[::-1], np.array([1e6, 1e6]))
    assert mix == pytest.approx([150, 150], rel=1e-5)
