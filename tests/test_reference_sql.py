"""Every job with reference SQL gives the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from windledger.plans import history, reference_sql, reports, steps

from .compare import assert_same_rows

MODULES = (history, steps, reports)


def _job(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


NAMES = sorted(
    n.lower() for n in dir(reference_sql) if n.isupper() and not n.startswith("_")
)

# The history jobs again on the copy with nulls, repeats and repeated keys.
ODD_NAMES = [
    "clean_history", "clean_history_ungated", "extraction_status", "cleaning_stage_counts",
    "metered_output", "observed_wind", "forecast_wind", "generator_catalogue", "drop_flatlines",
    "stuck_meter_runs", "duplicate_readings", "unit_version_overlaps",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, name):
    base = os.path.join(data_root, "sf0.001")
    assert_same_rows(_job(name)(spark, base), base, getattr(reference_sql, name.upper()))


@pytest.mark.parametrize("name", ODD_NAMES)
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    base = os.path.join(data_root, "odd")
    if not os.path.isdir(base):
        pytest.skip("no odd-row extracts beside the test data")
    assert_same_rows(_job(name)(spark, base), base, getattr(reference_sql, name.upper()))
