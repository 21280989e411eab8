"""Physical-plan checks: no Python evaluation, no cartesian products, filters reach the scan."""

from __future__ import annotations

import re

import pytest

from conftest import data_dir
import registry
from coursesweep.plans import links

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(registry.QUERIES))
def test_no_python_or_cartesian_nodes(spark, name):
    if name in registry.EAGER:
        pytest.skip("runs jobs when called; its plans are the queries it runs")
    text = plan_text(registry.QUERIES[name](spark, data_dir("sf0.001")))
    for node in FORBIDDEN:
        assert node not in text, f"{name} plans a {node}"


def test_term_filter_and_columns_reach_the_scan(spark):
    df = registry.QUERIES["hardlinks_report"](spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert "StringStartsWith(course_id,1157-INST00-)" in text
    assert "StringContains(main_data,<a)" in text
    # Only the needed content columns are read.
    assert "ReadSchema: struct<pk1:bigint,crsmain_pk1:bigint,main_data:string,dtmodified:timestamp_ntz>" in df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_top_k_limits_before_the_shuffle(spark):
    text = plan_text(registry.QUERIES["large_file_top_k"](spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize(
    "name, bodies",
    [(name, "main_data") for name in ("link_verdicts", "bad_links_by_item", "hardlink_rate_by_term", "cross_course_links", "hardlinks_report")]
    + [(name, "body") for name in ("greedy_file_links", "hardlink_repairs")],
)
@pytest.mark.parametrize("sent", [0, 1_000_000])
def test_bodies_are_not_shuffled(spark, monkeypatch, name, bodies, sent):
    monkeypatch.setattr(links, "MOST_SENT_COURSES", sent)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = registry.QUERIES[name](spark, data_dir("sf0.001"))._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        )
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert shuffled and not any(re.search(rf"\b{bodies}#", columns) for columns in shuffled)
    assert len(re.findall(rf"ReadSchema: .*\b{bodies}:", plan)) == 1
