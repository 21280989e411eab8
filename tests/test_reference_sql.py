"""Each query against its DuckDB reference SQL, on the regular and the odd extract."""

from __future__ import annotations

import pytest

from conftest import data_dir
from coursesweep.plans.reference import reference_sql
from oracle import diff, duckdb_rows, same_rows, spark_rows
import registry

SQL = reference_sql()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, name, dataset):
    root = data_dir(dataset)
    expected_cols, expected = duckdb_rows(SQL[name], root)
    actual_cols, actual = spark_rows(registry.QUERIES[name](spark, root))
    assert actual_cols == expected_cols
    assert same_rows(expected, actual), diff(expected, actual)


ORDERED = {
    "stale_courses_report": ["course_id"],
    "force_completion_report": ["user_id"],
    "integration_usage_report": ["user_id", "course_id"],
    "zero_credit_managed_courses": ["course_name"],
}


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_sorted_reports_keep_their_order(spark, name):
    root = data_dir("sf0.01")
    df = registry.QUERIES[name](spark, root)
    keys = [tuple(r[k] for k in ORDERED[name]) for r in df.collect()]
    assert keys == sorted(keys)
    assert len(keys) > 0


def test_orphaned_internal_report_is_largest_first(spark):
    rows = registry.QUERIES["orphaned_internal_report"](spark, data_dir("sf0.1")).collect()
    sizes = [r.size_mb for r in rows if r.size_mb is not None]
    assert sizes == sorted(sizes, reverse=True)
