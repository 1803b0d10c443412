"""Every query with a SQL file stating its result returns the same rows as that SQL run by DuckDB."""

from pathlib import Path

import pytest

from compare import assert_same_rows
from tidemark.queries import feed, jobs, merges, sales

QUERY_DIR = Path(feed.__file__).parent
SQL_FILES = sorted(QUERY_DIR.glob("*.sql"))


def query_function(name):
    for module in (feed, merges, jobs, sales):
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_query_matches_sql(spark, tables_small, sql_file):
    df = query_function(sql_file.stem)(spark, tables_small)
    assert_same_rows(df, tables_small, sql_file.read_text())
