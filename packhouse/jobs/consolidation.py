"""Consolidate all rounds from the three sources into a single responses table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.distributed.checkpoints import checkpoint
from packhouse.distributed.joins import null_safe_join, broadcast_if_small
from packhouse.distributed.ordering import with_row_number, sort_and_checkpoint
from packhouse.form import FIXED_FIELDS
from packhouse.functions.cells import clean
from packhouse.jobs.erasure import reapply_erasures
from packhouse.operators import downloads
from packhouse.operators.pricing import RESPONSE_KEY, clean_responses
from packhouse.operators.sheets import wide_as_responses
from packhouse.sources.stored_table import StoredTable
from packhouse.sources.tables import string_columns_ddl


def responses_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of cleaned submissions, numbered within each round."""
    schema = f"""round_id bigint, row_no bigint, source string, {string_columns_ddl(FIXED_FIELDS)},
        answers array<string>, n_answers int, erased boolean"""
    return StoredTable(
        spark, f"{output}/consolidated_responses", schema, key=["round_id"]
    )


def headers_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of item headers corresponding to each round's stored answers."""
    schema = "round_id bigint, source string, headers array<string>"
    return StoredTable(
        spark, f"{output}/consolidated_headers", schema, key=["round_id"]
    )


def consolidate(
    rounds: DataFrame,
    exports: DataFrame,
    responses: DataFrame,
    wide_sheet: DataFrame,
    output: str,
) -> None:
    """Overwrite each given round from its highest-priority source: download, then loaded responses, then wide sheet.

    Previously erased personal data is redacted before anything is written to the table.
    """
    latest_downloads = downloads.materialize_latest_downloads(
        downloads.validate_exports(exports, rounds)
    )
    downloaded = (
        downloads.bind_identity(exports, latest_downloads)
        .drop("export_id")
        .withColumn("source", F.lit("export"))
    )
    downloaded_headers = latest_downloads.select(
        "round_id", F.lit("export").alias("source"), "headers"
    )

    loaded = responses.withColumn("source", F.lit("responses")).unionByName(
        wide_as_responses(wide_sheet).withColumn("source", F.lit("wide"))
    )
    preferred_source = F.when(
        F.bool_or(F.col("source") == "responses"), "responses"
    ).otherwise("wide")
    loaded_headers = checkpoint(
        loaded.groupBy("round_id")
        .agg(preferred_source.alias("source"))
        .join(latest_downloads, "round_id", "left_anti")
        .join(rounds.select("round_id", "headers"), "round_id")
    )

    def select_from_source(source: str) -> DataFrame:
        matches_source = F.col("source") == source
        round_ids = broadcast_if_small(
            loaded_headers.filter(matches_source).select("round_id")
        )
        return null_safe_join(
            loaded.filter(matches_source), round_ids, ["round_id"], "left_semi"
        )

    selected = select_from_source("responses").unionByName(select_from_source("wide"))
    numbered = with_row_number(
        sort_and_checkpoint(selected, RESPONSE_KEY), ["round_id"], "row_no"
    ).drop("response_id")
    cleaned = clean_responses(numbered).withColumn(
        "answers", F.transform("answers", clean)
    )

    submissions = downloaded.unionByName(cleaned).withColumn(
        "n_answers", F.array_size(F.array_compact("answers"))
    )
    spark = rounds.sparkSession
    submissions = submissions.fillna({"n_answers": 0}).withColumn(
        "erased", F.lit(False)
    )
    table = responses_table(spark, output)
    table.write(reapply_erasures(submissions, rounds, table), clear=rounds)
    headers_table(spark, output).write(
        downloaded_headers.unionByName(loaded_headers), clear=rounds
    )
