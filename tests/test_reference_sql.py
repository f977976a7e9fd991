"""Each query against its reference SQL, run by DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tests.helpers import duck
from tollgate.operators import deliveries
from tollgate.plans import jobs
from tollgate.sources import tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delivery_profile_matches_reference_sql(spark, scale):
    """Compared by key and relative difference, since some means end just where they would be rounded."""
    root = data_dir(scale)
    got, want = ({tuple(r)[:3]: [float("-inf") if x is None else x for x in r[3:]] for r in rows} for rows in (
        jobs.delivery_profile(spark, root).collect(), duck(root).execute(deliveries.DELIVERY_PROFILE_SQL).fetchall()))
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key] == pytest.approx(row, rel=1e-9, abs=1e-9, nan_ok=True), key


def test_ordered_series_is_in_date_order(spark):
    dates = [r.date for r in jobs.ordered_series(spark, data_dir("odd")).collect()]
    assert dates == sorted(dates)
