"""Test that each query with reference SQL returns the same rows and has a scalable physical plan."""

import re

import pytest

from tests.compare import assert_same_rows, run_sql
from tickertone.queries import sql_for, sql_names
from tickertone.queries.catalog import all_queries


def get_query_plan(df, capsys, mode="simple") -> str:
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize("name", sql_names())
def test_query_matches_reference_sql(spark, data_dir, capsys, name):
    result_df = all_queries()[name](spark, data_dir)
    plan = get_query_plan(result_df, capsys)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)
    assert_same_rows(result_df, run_sql(data_dir, sql_for(name)))


@pytest.mark.parametrize("name", ["hybrid_labels", "history_features"])
def test_hourly_queries_use_one_pruned_scan_and_two_shuffles(
    spark, data_dir, capsys, name
):
    plan = get_query_plan(all_queries()[name](spark, data_dir), capsys, "formatted")
    (read_schema,) = re.findall("ReadSchema: .*", plan)
    assert "text" not in read_schema
    assert re.search(r"PushedFilters: .*GreaterThan\(volume,0\)", plan)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 2
