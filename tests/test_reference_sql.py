"""Every job with a reference statement returns exactly the statement's rows.

The statements run in DuckDB over the same Parquet tables; rows are compared
as multisets with doubles rounded to nine significant digits.  The ``odd``
table set carries nulls, NaNs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from barsmith.plans import reference_sql
from compare import assert_same
from jobs import job

NAMES = reference_sql.names()


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_dir, tables, name):
    root = f"{data_dir}/{tables}"
    assert_same(job(name)(spark, root), root, reference_sql.load(name))


def test_every_statement_has_a_job():
    for name in NAMES:
        assert callable(job(name))
