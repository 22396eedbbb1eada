"""Tests for streaming jobs: micro-batches, late-arriving data, and failures between a write and its commit."""

from datetime import datetime
from functools import partial

import pytest

from packhouse.form import Basket, Settings
from packhouse.jobs.intake import read_quarantine
from packhouse.operators import catalog
from packhouse.order_book import Forms
from packhouse.sources import stored_table
from packhouse.sources.tables import EXPORTS_SCHEMA, RESPONSES_SCHEMA
from packhouse.streaming import activity, billing, snapshots
from packhouse.streaming.arrivals import read_parquet_stream
from packhouse.streaming.parsed_forms import price_lists_table
from tests.builders import (
    make_response,
    make_round,
    make_sheet_csv,
    make_export,
    make_df,
    make_rounds_df,
)
from tests.comparing import collect_sorted_rows
from tests.stopping import stopped_at


@pytest.fixture
def forms(spark) -> Forms:
    return Forms(make_rounds_df(spark, make_round(1)))


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that appends any given rows to the source, restarts the job and processes all available data."""
    source_dir = str(tmp_path / "inbox")

    def append_and_run(job, *rows: dict, schema: str = RESPONSES_SCHEMA) -> None:
        if rows:
            make_df(spark, schema, rows).write.parquet(source_dir, mode="append")
        job(read_parquet_stream(spark, source_dir, schema)).trigger(
            availableNow=True
        ).start().awaitTermination()

    return append_and_run


def at(time: str) -> str:
    return f"30/04/2024 {time}"


def test_lines_are_written_exactly_once_after_failure_between_table_writes(
    spark, feed, forms, output
):
    def build_writer(stream_df):
        return billing.append_lines(stream_df, forms, output)

    with stopped_at("quarantine_lines"):
        feed(build_writer, make_response(1, answers=["2", "uma"]))
    feed(build_writer, make_response(2))
    stored_rows = collect_sorted_rows(
        billing.read_lines(spark, output), "response_id", "item_no", "destination"
    )
    assert stored_rows == [(1, 1, "priced"), (1, 2, "quarantine"), (2, 1, "priced")]


def test_product_totals_count_replayed_batch_once_and_propagate_nulls(
    spark, feed, forms, output
):
    def build_writer(stream_df):
        return billing.track_product_totals(stream_df, forms, output)

    with stopped_at("live_product_totals", after_writing=True):
        feed(build_writer, make_response(1, answers=["2", "uma"]))
    feed(build_writer, make_response(2, answers=["3", "1"]))
    stored_rows = collect_sorted_rows(
        billing.product_totals_table(spark, output).read(), "produto", "n_lines", "qt"
    )
    assert stored_rows == [("Alface ", 2, 5), ("Tomate ", 2, None)]


@pytest.fixture
def parsed_rounds(monkeypatch) -> list[int]:
    """Record a round's ID each time its headers are parsed."""
    original_item_headers = catalog.item_headers
    parsed_round_ids = []

    def recording_item_headers(rounds_df, *args):
        parsed_round_ids.extend(
            round_id for (round_id,) in collect_sorted_rows(rounds_df, "round_id")
        )
        return original_item_headers(rounds_df, *args)

    monkeypatch.setattr(catalog, "item_headers", recording_item_headers)
    return parsed_round_ids


def test_parsed_form_is_cached_across_restarts_until_edited(
    spark, feed, output, parsed_rounds
):
    table = billing.product_totals_table(spark, output)

    def run_and_get_totals(first_round: dict, *responses: dict):
        forms = Forms(
            make_rounds_df(
                spark, first_round, make_round(2), make_round(3, headers=None)
            )
        )
        feed(
            lambda stream_df: billing.track_product_totals(stream_df, forms, output),
            *responses,
        )
        return collect_sorted_rows(table.read(), "round_id", "preco", "qt")

    with stopped_at("live_product_totals_price_lists", after_writing=True):
        run_and_get_totals(
            make_round(1), make_response(1), make_response(2, round_id=3)
        )
    assert run_and_get_totals(
        make_round(1), make_response(3), make_response(4, round_id=2)
    ) == [(1, 2.5, 2), (2, 2.5, 1)]
    assert parsed_rounds == [1, 3, 2]

    edited_round = make_round(1, headers=["Alface (unidade) - R$ 3,00"])
    assert run_and_get_totals(
        edited_round, make_response(5), make_response(6, round_id=2)
    ) == [(1, 2.5, 2), (1, 3, 1), (2, 2.5, 2)]
    assert parsed_rounds == [1, 3, 2, 1]
    assert collect_sorted_rows(price_lists_table(table).read(), "round_id") == [
        (1,),
        (1,),
        (2,),
        (3,),
    ]


def test_basket_price_change_invalidates_cached_price_list(spark, feed, output):
    rounds_df = make_rounds_df(spark, make_round(1, layout="basket"))
    baskets = (Basket("cesta_pequena", "Pequena"),)
    for response_id, price in enumerate(["70", "80", "70"]):
        forms = Forms(
            rounds_df, baskets, Settings(basket_prices={"cesta_pequena": price})
        )
        basket_response = make_response(response_id, answers=[], cesta="Pequena")
        feed(partial(billing.append_lines, forms=forms, output=output), basket_response)
    assert collect_sorted_rows(
        billing.read_lines(spark, output), "response_id", "total"
    ) == [(0, 70), (1, 80), (2, 70)]


def test_repeat_alert_fires_on_second_distinct_timestamp_and_is_updated(
    spark, feed, output
):
    def run_and_get_alerts(*responses):
        feed(
            lambda stream_df: activity.track_repeat_alerts(stream_df, output),
            *responses,
        )
        return collect_sorted_rows(activity.alerts_table(spark, output).read())

    assert run_and_get_alerts(make_response(5), make_response(6)) == []
    with stopped_at("repeat_alerts", after_writing=True):
        run_and_get_alerts(make_response(7, ts=None))
    assert run_and_get_alerts() == [(1, "Ana", 2, 5, 7)]
    assert run_and_get_alerts(make_response(1)) == [(1, "Ana", 2, 1, 7)]


def test_late_duplicate_order_counts_once_in_its_event_time_hour(
    spark, feed, forms, output
):
    def build_writer(stream_df):
        return activity.track_hourly_intake(stream_df, forms, output)

    with stopped_at("hourly_intake"):
        feed(
            build_writer,
            make_response(1, ts=at("08:10:00")),
            make_response(2, ts="30/09/2024 09:00:00"),
            make_response(3, ts="ontem"),
        )
    feed(build_writer, make_response(4, answers=["4"], ts=at("08:10:00")))
    stored_rows = collect_sorted_rows(activity.hours_table(spark, output).read())
    assert stored_rows == [
        (1, datetime(2024, 4, 30, 8), 2, 1, 10),
        (1, datetime(2024, 9, 30, 9), 1, 1, 2.5),
    ]
    assert collect_sorted_rows(
        activity.undated_table(spark, output).read(), "response_id"
    ) == [(3,)]


def test_late_response_merges_two_sessions(spark, feed, output):
    def run_and_get_sessions(*responses):
        feed(lambda stream_df: activity.track_sessions(stream_df, output), *responses)
        return collect_sorted_rows(
            activity.sessions_table(spark, output).read(),
            "first_response_id",
            "n_responses",
        )

    event_times = {1: "08:00:00", 2: "09:00:00", 3: "09:30:01"}
    initial_responses = [
        make_response(response_id, ts=at(time))
        for response_id, time in event_times.items()
    ]
    assert run_and_get_sessions(*initial_responses) == [(1, 1), (2, 1), (3, 1)]
    with stopped_at("order_sessions", after_writing=True):
        run_and_get_sessions(make_response(4, ts=at("08:30:00")))
    assert run_and_get_sessions() == [(1, 3), (3, 1)]


def test_out_of_order_download_does_not_overwrite_newer_snapshot(
    spark, feed, forms, output
):
    def ingest_exports(*exports):
        feed(
            lambda stream_df: snapshots.track_snapshots(stream_df, forms, output),
            *exports,
            schema=EXPORTS_SCHEMA,
        )

    latest_valid_export = make_export(1, 1, make_sheet_csv(["Ana", "2", ""]), hour=5)
    empty_export = make_export(2, 1, None, hour=9)
    with stopped_at("round_snapshots"):
        ingest_exports(latest_valid_export, empty_export)
    ingest_exports(
        make_export(3, 1, make_sheet_csv(["Zoe", "9", "9"]), hour=1),
        latest_valid_export,
        empty_export,
    )
    snapshots_df = snapshots.snapshots_table(spark, output).read()
    assert collect_sorted_rows(
        snapshots_df, "export_id", "n_lines", "priced_total"
    ) == [(1, 1, 5)]
    assert collect_sorted_rows(
        read_quarantine(spark, output), "export_id", "status"
    ) == [(2, "empty")]


@pytest.fixture
def n_opened(monkeypatch) -> list[int]:
    """Set the compaction threshold to three versions and record how many versions each read opens."""
    monkeypatch.setattr(stored_table, "MAX_LIVE_VERSIONS", 3)
    original_current_rows = stored_table.StoredTable._current_rows
    version_counts = []

    def recording_current_rows(table, versions, narrow):
        version_counts.append(len(versions))
        return original_current_rows(table, versions, narrow)

    monkeypatch.setattr(
        stored_table.StoredTable, "_current_rows", recording_current_rows
    )
    return version_counts


def test_orders_are_deduplicated_across_compaction(
    spark, feed, forms, output, n_opened
):
    for batch in range(4):
        late_responses = [
            make_response(1_000 * batch + i, ts=at("08:10:00")) for i in range(1, 1_000)
        ]
        on_time_response = make_response(1_000 * batch, ts=at(f"1{batch}:00:00"))
        feed(
            lambda stream_df: activity.track_hourly_intake(stream_df, forms, output),
            on_time_response,
            *late_responses,
        )
    stored_rows = collect_sorted_rows(
        activity.hours_table(spark, output).read(),
        "hour_start",
        "n_responses",
        "n_orders",
    )
    later_hours = [(datetime(2024, 4, 30, hour), 1, 1) for hour in range(10, 14)]
    assert stored_rows == [(datetime(2024, 4, 30, 8), 3_996, 1), *later_hours]
    assert max(n_opened) <= 3


def test_hot_key_across_batches_loses_no_data_and_bounds_versions_read(
    spark, feed, output, n_opened
):
    for batch in range(5):
        responses = [
            make_response(1_000 * batch + i, ts=str(batch + i % 2))
            for i in range(1_000)
        ]
        feed(
            lambda stream_df: activity.track_repeat_alerts(stream_df, output),
            *responses,
        )
    assert collect_sorted_rows(activity.alerts_table(spark, output).read()) == [
        (1, "Ana", 6, 0, 4_999)
    ]
    assert max(n_opened) <= 3
