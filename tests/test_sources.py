"""Schema checks on read and the key slicing of the JDBC reader."""

from __future__ import annotations

import re

import pytest

from coursesweep.sources import jdbc
from coursesweep.sources.tables import SchemaMismatch, read_table


def _holds(pred: str, key: int | None) -> bool:
    if pred == "1 = 1":
        return True
    if key is None:
        return "IS NULL" in pred
    expr = re.sub(r"pk1", str(key), pred.replace(" OR pk1 IS NULL", "")).replace("AND", "and")
    return bool(eval(expr.replace("1 = 1", "True")))


@pytest.mark.parametrize("lower, upper, slices", [(0, 100, 4), (5, 6, 8), (1, 1, 1), (0, 1000, 26)])
def test_key_slices_cover_every_key_once(lower, upper, slices):
    preds = jdbc.key_slices("pk1", lower, upper, slices)
    assert 1 <= len(preds) <= slices
    for key in [lower - 5, lower, (lower + upper) // 2, upper, upper + 7, None]:
        assert sum(_holds(p, key) for p in preds) == 1, (key, preds)


def test_read_checks_declared_schema(spark, scratch):
    spark.createDataFrame([(1, "x")], "pk1 bigint, link_name string").write.parquet(f"{scratch}/files.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "files")
    spark.createDataFrame([(1, "x", "big")], "pk1 bigint, link_name string, file_size string").write.mode(
        "overwrite").parquet(f"{scratch}/files.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "files")


def test_load_tables_reads_other_formats(spark, scratch):
    from coursesweep.sources.tables import load_tables

    spark.createDataFrame([(1, "a.html", 10)], "pk1 bigint, link_name string, file_size bigint").write.option(
        "header", True).csv(f"{scratch}/files.csv")
    tables = load_tables(spark, scratch, "csv", {"header": "true"}, names=["files"])
    assert [tuple(r) for r in tables["files"].collect()] == [(1, "a.html", 10)]


def test_labelled_export_uses_headings(spark, scratch):
    import os

    from coursesweep.sources.export import write_report

    df = spark.createDataFrame([("c1", "/x")], "course_id string, link_found string")
    path = write_report(df, scratch, "hardlinks_report", "1157", labelled=True)
    texts = [open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.endswith(".csv")]
    assert any(t.startswith("course id,link found") for t in texts)
