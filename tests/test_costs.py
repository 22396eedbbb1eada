"""Performance tests: no needless shuffles or sorts of large rows, and no task or driver operation per small file."""

import random
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from packhouse.cli import discover_queries
from packhouse.distributed.sessions import clone_session
from packhouse.form import IDENTITY_HEADERS
from packhouse.jobs import handover, intake
from packhouse.operators import downloads
from packhouse.sources.tables import Tables
from packhouse.streaming import arrivals
from tests.builders import (
    make_response,
    make_round,
    make_sheet_csv,
    append_to_tables,
    make_export,
    make_csv,
    make_exports_df,
    make_rounds_df,
)
from tests.comparing import get_physical_plan, collect_sorted_rows

QUERIES = discover_queries()


@pytest.fixture
def tables(tmp_path) -> str:
    # The customer data is synthetic.
    return append_to_tables(
        Path(tmp_path, "tables"),
        form_rounds=[make_round(1), make_round(2)],
        form_responses=[
            make_response(1, "Ana", ["1", "2"]),
            make_response(2, "Bia"),
            make_response(3, "Ana", round_id=2),
        ],
        form_exports=[
            make_export(1, 1, make_sheet_csv(["Ana", "1", "2"], ["Bia", "1", ""])),
            make_export(2, 2, make_sheet_csv()),
        ],
    )


@pytest.fixture
def executed(spark):
    """Return a function that lists the physical plans of recent queries and writes."""

    def get_executed_plans() -> list[str]:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return [
            executions.apply(index).physicalPlanDescription()
            for index in range(executions.size())
        ]

    return get_executed_plans


def find_operator_inputs(operator: str, plans: list[str]) -> list[str]:
    return re.findall(rf"\) {operator}\b.*\nInput \[\d+\]: (.*)", "".join(plans))


def test_staged_cells_are_written_without_sorting(spark, tables, output, executed):
    staged_df = QUERIES["stage_rounds"](spark, tables, output)
    write_plans = [plan for plan in executed() if f"{output}/staged_cells" in plan]
    assert write_plans and not any(
        "resp#" in columns
        for columns in find_operator_inputs(
            "Sort", [*write_plans, get_physical_plan(staged_df)]
        )
    )
    assert collect_sorted_rows(staged_df, "round_id", "n_cells", "n_answered") == [
        (1, 4, 3),
        (2, 0, 0),
    ]


def test_local_file_naming_in_tasks_matches_remote_naming_on_driver(
    spark, tables, output, mounted, monkeypatch
):
    remote_rows = collect_sorted_rows(
        QUERIES["sheet_handover"](spark, tables, mounted(f"{output}-far"))
    )
    monkeypatch.delattr(handover, "name_part_file")
    assert (
        len(remote_rows) == 8
        and collect_sorted_rows(QUERIES["sheet_handover"](spark, tables, output))
        == remote_rows
    )


def test_incremental_staging_does_not_sort_cells(spark, tables, output, executed):
    QUERIES["stage_round"](spark, tables, output, make_round(2)["title"])
    cells_df = QUERIES["stage_round"](spark, tables, output, make_round(1)["title"])
    write_plans = [
        plan for plan in executed() if f"{output}/staged_cells/version=2" in plan
    ]
    assert write_plans and not any(
        "resp#" in columns for columns in find_operator_inputs("Sort", write_plans)
    )
    assert collect_sorted_rows(cells_df, "nome", "resp") == [
        ("Ana", "1"),
        ("Ana", "2"),
        ("Bia", "1"),
        ("Bia", None),
    ]


@pytest.fixture
def with_bulky_sheet(spark, tables):
    """Add a large sheet and provide a query runner that returns the result and how many times the sheet was shuffled."""
    # The extra cell is synthetic random data, so it cannot be compressed.
    sheet = make_sheet_csv(["Caio", "2", "", random.Random(0).randbytes(500_000).hex()])
    append_to_tables(
        Path(tables),
        form_rounds=[make_round(3)],
        form_exports=[make_export(3, 3, sheet)],
    )

    def get_shuffle_write_bytes() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            spark._jsc.sc().statusStore().executorSummary("driver").totalShuffleWrite()
        )

    def run_query(name: str, broadcast_bytes: int) -> tuple[DataFrame, int]:
        bytes_before = get_shuffle_write_bytes()
        result_df = QUERIES[name](
            clone_session(
                spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
            ),
            tables,
        )
        return result_df, round((get_shuffle_write_bytes() - bytes_before) / len(sheet))

    return run_query


def test_staging_shuffles_csv_text_only_once_for_unpivot(with_bulky_sheet):
    # The broadcast threshold fits the download IDs, but not their rounds or headers.
    cells_df, n_shuffles = with_bulky_sheet("stage_round", broadcast_bytes=100)
    assert n_shuffles == 1
    assert collect_sorted_rows(cells_df.filter("round_id > 1"), "nome", "resp") == [
        ("Caio", "2"),
        ("Caio", None),
    ]


def test_rejected_exports_are_quarantined_when_rounds_exceed_broadcast_threshold(
    spark, spark_at_scale, tables, output
):
    # The invalid CSV contents are synthetic.
    invalid_exports = [
        (3, 1, '"cut'),
        (3, 1, '"cut'),
        (3, 1, "a,b"),
        (4, 1, None),
        (4, 1, ""),
        (None, 1, "c"),
        (1, 1, "d"),
    ]
    unmatched_exports = [
        (5, 9, make_sheet_csv(["Ana", "1"])),
        (6, None, make_sheet_csv()),
    ]
    append_to_tables(
        Path(tables),
        form_exports=[
            make_export(*export) for export in invalid_exports + unmatched_exports
        ],
    )

    def run_validation(input_tables: Tables, output_dir: str) -> list[tuple]:
        return collect_sorted_rows(
            intake.validate_and_quarantine(
                input_tables.exports, input_tables.rounds, output_dir
            ).drop("columns")
        )

    assert run_validation(Tables(spark_at_scale, tables), output) == run_validation(
        Tables(spark, tables), f"{output}-few"
    )
    quarantined_rows = collect_sorted_rows(
        intake.read_quarantine(spark, output), "export_id", "round_id", "csv_text"
    )
    assert len(quarantined_rows) == 8 and set(quarantined_rows) == {
        *invalid_exports,
        *unmatched_exports,
    }


def test_refresh_writes_reports_directly_from_tasks(spark, tables, output, monkeypatch):
    monkeypatch.delattr(DataFrameWriter, "text")
    assert collect_sorted_rows(
        QUERIES["refresh_reports"](spark, tables, output), "round_id", "slip_rows"
    ) == [(1, 19), (2, 0)]
    assert len(list(Path(output, "reports").rglob("part-*"))) == 6


def test_item_cells_are_sliced_around_identity_columns_without_per_cell_checks(spark):
    timestamp_header, name_header, *other_headers = IDENTITY_HEADERS.values()
    sheet = make_csv(
        [
            ["a", *other_headers, "b", "c", name_header, timestamp_header, "d"],
            ["1", *other_headers, "", "3", "Ana", "", "4", "5"],
            ["6"],
        ]
    )
    exports_df = make_exports_df(spark, make_export(1, 1, sheet))
    latest_df = downloads.materialize_latest_downloads(
        downloads.validate_exports(exports_df, make_rounds_df(spark, make_round(1)))
    )
    submissions_df = downloads.bind_identity(exports_df, latest_df).orderBy("row_no")
    assert latest_df.first().headers == ["a", "b", "c", "d"]
    assert [row.answers for row in submissions_df.collect()] == [
        ["1", None, "3", "4"],
        ["6", None, None, None],
    ]
    assert "array_contains" not in get_physical_plan(submissions_df)


@pytest.fixture
def shuffled_by(spark_at_scale, tables, monkeypatch):
    """Return a function that runs a query as if on very large tables and lists the input columns of each shuffle."""
    df_class = type(spark_at_scale.range(1))
    plans = []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    def run_query(name: str) -> list[str]:
        plans.append(get_physical_plan(QUERIES[name](spark_at_scale, tables)))
        return find_operator_inputs("Exchange", plans)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return run_query


@pytest.mark.parametrize("name", ["write_slips"])
def test_stacked_slips_are_shuffled_once_as_whole_grids(shuffled_by, name):
    line_shuffles = [
        columns for columns in shuffled_by(name) if re.search("produto#|c1#", columns)
    ]
    assert len(line_shuffles) == 1 and "_grid#" in line_shuffles[0]


@pytest.mark.parametrize("name", ["stack_sections"])
def test_slips_are_rendered_and_numbered_without_shuffling_lines(shuffled_by, name):
    shuffles = shuffled_by(name)
    assert shuffles and not any(
        re.search("produto#|c1#", columns) for columns in shuffles
    )


def test_pick_lines_get_stop_numbers_before_shuffle(shuffled_by):
    pick_shuffles = [
        columns
        for columns in shuffled_by("pick_lists")
        if "produto#" in columns and "nome#" in columns
    ]
    assert pick_shuffles and all("stop_no#" in columns for columns in pick_shuffles)


@pytest.fixture
def most_tasks(spark, tables):
    """Add 60 sheets and provide a query runner that returns the maximum number of tasks in any stage."""
    ids, sc = range(10, 70), spark.sparkContext
    sheet = make_sheet_csv(["Ana", "1", ""]).replace("\r\n", ",CESTAS PRONTAS\r\n", 1)
    rounds = [make_round(id_, layout="basket") for id_ in ids]
    exports = [make_export(id_, id_, sheet) for id_ in ids]
    append_to_tables(Path(tables), form_rounds=rounds, form_exports=exports)

    def run_query(name: str) -> int:
        sc.setLocalProperty("spark.jobGroup.id", tables)
        try:
            assert (
                QUERIES[name](spark, tables)
                .filter("round_id >= 10")
                .select("round_id")
                .distinct()
                .count()
                == 60
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        tracker = sc.statusTracker()
        stage_ids = [
            stage_id
            for job_id in tracker.getJobIdsForGroup(tables)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        ]
        return max(
            stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
        )

    return run_query


@pytest.mark.parametrize("name", ["reprice_reports", "basket_round_reports"])
def test_small_files_do_not_create_one_task_per_file(most_tasks, name):
    assert most_tasks(name) < 60


def test_micro_batch_is_cached_then_unpersisted(spark, tables, output, monkeypatch):
    recorded_batches = []
    original_admit = arrivals.admit

    def admit_spy(batch_df, *args):
        recorded_batches.append((batch_df, batch_df.storageLevel.useMemory))
        return original_admit(batch_df, *args)

    monkeypatch.setattr(arrivals, "admit", admit_spy)
    assert collect_sorted_rows(
        QUERIES["stream_hourly_intake"](spark, tables, output), "n_orders"
    ) == [(3,)]
    assert recorded_batches and all(
        was_cached and not batch_df.storageLevel.useMemory
        for batch_df, was_cached in recorded_batches
    )


def test_erasure_joins_only_old_submissions_by_name(spark, tables, output, executed):
    QUERIES["erase_lapsed_customers"](spark, tables, output)
    (rewrite_plan,) = [
        plan
        for plan in executed()
        if f"{output}/consolidated_responses/version=2" in plan
    ]
    assert re.search(
        r"Condition : NOT coalesce\(\(delivery_date#\d+ >= 2024-06-01", rewrite_plan
    )
