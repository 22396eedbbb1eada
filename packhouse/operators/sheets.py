"""Unpivot the 104-column sheet and downloaded sheets to long format, and profile columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.distributed.joins import look_up
from packhouse.form import LAYOUT_HEADERS, WIDE_LAYOUT
from packhouse.functions.cells import clean
from packhouse.operators.catalog import drop_unnamed
from packhouse.sources.tables import WIDE_ITEM_COLUMNS


def as_wide_form_rounds(rounds: DataFrame) -> DataFrame:
    """Set every round to the wide layout, which has no baskets or header rewriting."""
    return rounds.withColumn("layout", F.lit(WIDE_LAYOUT))


def wide_as_responses(wide_sheet: DataFrame) -> DataFrame:
    """Convert the 104-column sheet to the responses schema, collecting the item columns into an ``answers`` array."""
    null_columns = {field: F.lit(None).cast("string") for field in LAYOUT_HEADERS}
    return (
        wide_sheet.withColumns({**null_columns, "answers": F.array(*WIDE_ITEM_COLUMNS)})
        .withColumnRenamed("row_id", "response_id")
        .drop(*WIDE_ITEM_COLUMNS)
    )


def unpivot_responses(responses: DataFrame, rounds: DataFrame) -> DataFrame:
    """Unpivot to one row per response and named header, without rewriting headers.

    ``resp`` is null where the ``answers`` array is null or too short.
    """
    headers = rounds.select("round_id", F.transform("headers", clean).alias("headers"))
    exploded_headers = F.posexplode("headers").alias("index", "header")
    return (
        drop_unnamed(
            look_up(responses, headers, ["round_id"], salt_by="response_id").select(
                "*", exploded_headers
            )
        )
        .withColumns(
            {"item_no": F.col("index") + 1, "resp": clean(F.get("answers", "index"))}
        )
        .drop("headers", "answers", "index")
    )


def profile_columns(records: DataFrame, downloads: DataFrame) -> DataFrame:
    """Profile each column of each download, including the type that a CSV reader would infer.

    Regexes are evaluated once per distinct column value instead of once per cell.
    """
    cell = F.col("cell")
    inferred_type = (
        F.when(F.every(cell.rlike(r"\A-?\d+\z")), "integer")
        .when(F.every(cell.rlike(r"\A-?\d+(?:\.\d+)?\z")), "decimal")
        .otherwise("text")
    )
    column_stats = (
        _non_null_cells(records)
        .groupBy("export_id", "index", "cell")
        .count()
        .groupBy("export_id", "index")
        .agg(
            F.sum("count").alias("n_filled"),
            F.count("*").alias("n_distinct"),
            F.max(F.length(cell)).alias("max_length"),
            inferred_type.alias("guessed_type"),
            F.sum(F.when(cell.rlike(r"\A0\d+\z"), F.col("count"))).alias(
                "n_leading_zero"
            ),
        )
    )
    return (
        downloads.select(
            "round_id", "export_id", F.posexplode("columns").alias("index", "header")
        )
        .join(column_stats, ["export_id", "index"], "left")
        .fillna(
            {
                "n_filled": 0,
                "n_distinct": 0,
                "guessed_type": "empty",
                "n_leading_zero": 0,
            }
        )
        .withColumn("col_no", F.col("index") + 1)
    )


def describe_columns(records: DataFrame, downloads: DataFrame) -> DataFrame:
    """Collect each download's column names and types into ``described``. Unnamed columns become ``X<position>``."""
    name = F.coalesce("header", F.concat(F.lit("X"), "col_no")).alias("column_name")
    column_metadata = F.collect_list(F.struct("col_no", name, "guessed_type")).alias(
        "described"
    )
    return profile_columns(records, downloads).groupBy("export_id").agg(column_metadata)


def join_column_metadata(records: DataFrame, column_metadata: DataFrame) -> DataFrame:
    """Return non-null cells with their `describe_columns` metadata. Joining before exploding avoids shuffling cells."""
    joined = look_up(
        records.filter("row_no > 0"), column_metadata, ["export_id"], salt_by="row_no"
    )
    cells = joined.select("export_id", "row_no", F.inline("described"), "cells")
    return (
        cells.withColumn("cell", F.try_element_at("cells", "col_no"))
        .filter("cell IS NOT NULL")
        .drop("cells")
    )


def _non_null_cells(records: DataFrame) -> DataFrame:
    cells = F.posexplode_outer("cells").alias("index", "cell")
    return (
        records.filter("row_no > 0")
        .select("export_id", "row_no", cells)
        .filter("cell IS NOT NULL")
    )
