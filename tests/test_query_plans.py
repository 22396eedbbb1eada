"""Scalability regression tests for the physical plans of the core queries."""

import re

import pytest

from packhouse.cli import discover_queries
from tests.comparing import get_physical_plan

QUERIES = discover_queries()


def test_pricing_prunes_columns_and_avoids_shuffle_for_small_price_table(
    spark, small_tables
):
    plan = get_physical_plan(QUERIES["price_lines"](spark, small_tables))
    assert (
        "struct<response_id:bigint,round_id:bigint,nome:string,cesta:string,answers:array<string>>"
        in plan
    )
    assert "hashpartitioning" not in plan


def test_pricing_at_scale_shuffles_salted_responses_not_exploded_answers(
    spark_at_scale, small_tables
):
    plan = get_physical_plan(QUERIES["price_lines"](spark_at_scale, small_tables))
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert any(
        "answers#" in columns and "_salt#" in columns for columns in shuffle_inputs
    )
    assert not any("resp#" in columns for columns in shuffle_inputs)


@pytest.fixture
def plans_of(spark_at_scale, small_tables, monkeypatch):
    """Return a function that captures a query's physical plans: one per checkpoint, then the final plan."""
    df_class = type(spark_at_scale.range(1))
    plans = []
    original_checkpoint = df_class.checkpoint

    def recording_checkpoint(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    def capture_plans(name: str) -> list[str]:
        final_plan = get_physical_plan(QUERIES[name](spark_at_scale, small_tables))
        return [*plans, final_plan]

    monkeypatch.setattr(df_class, "checkpoint", recording_checkpoint)
    return capture_plans


@pytest.mark.parametrize(
    "name", ["delivery_fees", "name_variants", "bind_identity", "price_index"]
)
def test_plans_have_no_cross_join_single_partition_or_python_udf(plans_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython",
        "".join(plans_of(name)),
    )


def test_customer_name_filter_is_pushed_down(plans_of):
    assert re.search(
        r"PushedFilters: .*StringContains\(nome", plans_of("filter_customer")[-1]
    )


@pytest.mark.parametrize(
    "name", ["revenue_rollup", "doubtful_quantities", "bill_corrections"]
)
def test_answers_are_scanned_once(plans_of, name):
    assert len(re.findall("ReadSchema: .*answers", "".join(plans_of(name)))) == 1
