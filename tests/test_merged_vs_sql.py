"""The merged table against its reference SQL, run in DuckDB over the same raw tables."""

import os

import numpy as np
import pytest

from reliefcost.plans import cleaning as L
from tests.conftest import duck



def _compare(ref, got):
    assert list(ref.columns) == list(got.columns)
    assert len(ref) == len(got)
    for c in ref.columns:
        a, b = ref[c], got[c]
        if a.dtype.kind == "f" or b.dtype.kind == "f":
            assert np.allclose(a.astype(float), b.astype(float), rtol=1e-9, equal_nan=True), c
        else:
            assert ((a == b) | (a.isna() & b.isna())).all(), c


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_merged_matches_sql(spark, data_root, which):
    root = os.path.join(data_root, which)
    ref = duck(root).sql(L.MERGED_DISASTERS_SQL).df().sort_values("disasterNumber").reset_index(drop=True)
    got = L.merged_table(spark, root).toPandas().sort_values("disasterNumber").reset_index(drop=True)
    _compare(ref, got)


def test_written_merged_table(spark, sf001):
    written = L.clean_merge_disasters(spark, sf001)
    assert written.count() == L.merged_table(spark, sf001).count()
    assert written.schema == L.merged_table(spark, sf001).schema
    assert written.select("disasterNumber").distinct().count() == written.count()
