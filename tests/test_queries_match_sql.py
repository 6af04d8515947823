"""Every query that has a SQL statement of its result matches it, on the
regular exports and on the small exports with nulls, repeats and odd keys."""

import pytest

from arrearscope.plans import queries as q
from arrearscope.plans.sql_definitions import SQL_BY_QUERY
from tests.compare import assert_same
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_BY_QUERY))
def test_query_matches_sql(spark, name, folder):
    base = data_dir(folder)
    df = getattr(q, name)(spark, base)
    assert_same(df, base, SQL_BY_QUERY[name])
