"""Every report that has reference SQL beside it returns exactly the SQL's rows (DuckDB)."""

import os

import pytest

from paddock.plans import (championship, history, laps, marts, pits, quality, qualifying, reports, sketches,
                           strategy, teammates)
from tests.oracle import assert_same

MODULES = [championship, history, laps, marts, pits, quality, qualifying, reports, sketches, strategy, teammates]

CASES = [(m.__name__.rsplit(".", 1)[1], attr[:-4].lower()) for m in MODULES for attr in dir(m)
         if attr.endswith("_SQL") and callable(getattr(m, attr[:-4].lower(), None))]


@pytest.mark.parametrize("module,name", CASES)
@pytest.mark.parametrize("scale", ["sf0.01"])
def test_matches_reference_sql(spark, data_dir, module, name, scale):
    mod = next(m for m in MODULES if m.__name__.endswith("." + module))
    folder = os.path.join(data_dir, scale)
    assert_same(getattr(mod, name)(spark, folder), getattr(mod, name.upper() + "_SQL"), folder)
