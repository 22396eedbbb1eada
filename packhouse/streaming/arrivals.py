"""Helpers to read incoming files as a stream and write its micro-batches to stored tables."""

import math
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from packhouse.distributed.joins import null_safe_join
from packhouse.order_book import Forms, OrderBook
from packhouse.sources.inbox import Inbox
from packhouse.sources.stored_table import StoredTable, get_stream_load_name
from packhouse.sources.tables import RESPONSES_SCHEMA
from packhouse.streaming.parsed_forms import price_lists_table, with_cached_price_lists


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, using the given schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_as_stream(
    df: DataFrame, id_column: str, folder: str, n_batches: int = 3
) -> DataFrame:
    """Replay a whole table as a stream of several micro-batches, to backfill a streaming job.

    Only rows not yet in the folder are staged, so a rerun resumes where the previous run ended.
    """
    n_files = Inbox(df.sparkSession, folder).deliver(df, id_column, n_batches)
    return read_parquet_stream(
        df.sparkSession, folder, df.schema, max(1, math.ceil(n_files / n_batches))
    )


def for_each_batch(
    stream: DataFrame, func: Callable[[DataFrame, str], None], table: StoredTable
) -> DataStreamWriter:
    """Call ``func`` with each micro-batch and a load name that is stable across replays.

    The stream's checkpoint is stored under ``table``, the job's main output table.
    """
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: func(batch, get_stream_load_name(batch_id))
    )
    return writer.option("checkpointLocation", f"{table.path}/_checkpoint")


def for_each_order_book(
    responses: DataFrame,
    forms: Forms,
    func: Callable[[OrderBook, str], None],
    table: StoredTable,
) -> DataStreamWriter:
    """Like `for_each_batch`, but pass an `OrderBook` of each micro-batch's responses and their reloaded forms.

    Only new and edited forms are parsed. A response to an unknown round stays pending, and is processed in the first
    micro-batch after its round appears.
    """

    def process_batch(batch: DataFrame, load: str) -> None:
        # Cache the micro-batch: Spark does not prune its columns, so every use would decode all answers again.
        batch.persist()
        try:
            latest_forms = forms.reloaded()
            book = OrderBook.for_arrivals(
                latest_forms,
                admit(batch, latest_forms.rounds, pending_rows_table(table), load),
            )
            func(
                replace(
                    book,
                    forms=with_cached_price_lists(book.forms, price_lists_table(table)),
                ),
                load,
            )
        finally:
            batch.unpersist()

    return for_each_batch(responses, process_batch, table)


def pending_rows_table(
    table: StoredTable, schema: str = RESPONSES_SCHEMA, id_column: str = "response_id"
) -> StoredTable:
    """Return the side table for rows that arrived before their round. A null ``released_in`` means still pending."""
    schema = f"{schema}, parked_in string, released_in string"
    return StoredTable(table.spark, f"{table.path}_parked", schema, key=[id_column])


def admit(
    batch: DataFrame, rounds: DataFrame, parked: StoredTable, load: str
) -> DataFrame:
    """Return the new and pending rows whose round is known, and defer the rest.

    The selection is persisted first, so replaying the load returns the same rows.
    """
    round_ids = rounds.select("round_id")
    current_load = F.lit(load)
    unmatched = null_safe_join(batch, round_ids, ["round_id"], "left_anti")
    if not parked.exists() and unmatched.isEmpty():
        return batch
    releasable = null_safe_join(
        parked.read().filter("released_in IS NULL"),
        round_ids,
        ["round_id"],
        "left_semi",
    )
    unmatched = unmatched.withColumns(
        {"parked_in": current_load, "released_in": F.lit(None)}
    )
    parked.write(
        releasable.withColumn("released_in", current_load).unionByName(unmatched),
        load=load,
    )

    snapshot = parked.read()
    matched = batch.join(
        snapshot.filter(F.col("parked_in") == load).select(*parked.key),
        list(parked.key),
        "left_anti",
    )
    return matched.unionByName(
        snapshot.filter(F.col("released_in") == load).select(*batch.columns)
    )
