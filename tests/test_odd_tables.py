"""The SQL comparisons again, over the small copy of the tables that holds
nulls, repeated rows and repeated keys (``odd`` beside the scale folders)."""

import os

import pytest

from flatlake.plans import loads, raw_zone, reports
from tests import test_feed_and_loads, test_raw_zone, test_reports
from tests.compare import diff
from tests.conftest import data_root, duck_for

ODD = os.path.join(data_root(), "odd")
CASES = (
    [(reports, n, s) for n, s in test_reports.CASES]
    + [(raw_zone, n, s) for n, s in test_raw_zone.CASES]
    + [(raw_zone, n, s) for n, s in test_feed_and_loads.FEED + test_feed_and_loads.GATES]
    + [(loads, n, s) for n, s in test_feed_and_loads.LOADS]
)


@pytest.fixture(scope="module")
def odd_duck():
    if not os.path.isdir(ODD):
        pytest.skip("no odd tables beside the scale folders")
    return duck_for(ODD)


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_odd_tables_match_sql(spark, odd_duck, module, name, sql):
    d = diff(getattr(module, name)(spark, ODD), odd_duck, sql)
    assert d is None, d
