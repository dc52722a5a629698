"""Every job that has a SQL statement agrees with it on DuckDB over the same tables."""

import pytest

from reviewlens.jobs import JOBS
from reviewlens.plans import sql_statement, sql_statement_names
from tests.oracle import assert_same

NAMES = [n for n in sql_statement_names() if n in JOBS]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, name, dataset):
    import os

    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), dataset)
    assert_same(JOBS[name](spark, data_dir), sql_statement(name), data_dir)
