"""Each query with reference SQL returns exactly the rows DuckDB computes."""

import pytest

from strata import published
from strata.plans.reference_sql import ORACLE_SQL
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference(spark, sf001, con, name):
    df = getattr(published, name)(spark, sf001)
    assert_same(df, con, ORACLE_SQL[name])
