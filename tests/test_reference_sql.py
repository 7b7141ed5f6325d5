"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from homescope import jobs
from homescope.plans.oracle import reference_names, reference_sql
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_dir

NAMES = reference_names()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    got = rows_of_spark(getattr(jobs, name)(spark, path))
    want = rows_of_duck(duck(path), reference_sql(name))
    assert_same_rows(got, want)
