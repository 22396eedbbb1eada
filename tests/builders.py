"""Builders for small test input tables. All names, phone numbers and addresses used with them are synthetic."""

import csv
import io
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from packhouse.form import IDENTITY_HEADERS, Basket
from packhouse.operators.pricing import clean_responses
from packhouse.order_book import Forms, OrderBook
from packhouse.sources import tables
from packhouse.sources.tables import EXPORTS_SCHEMA, RESPONSES_SCHEMA, ROUNDS_SCHEMA

HEADERS = ["Alface (unidade) - R$ 2,50", "Tomate (kg) - R$ 7,00"]


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    return spark.createDataFrame(
        _make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def append_to_tables(folder: Path, **rows: Iterable[dict | tuple]) -> str:
    """Append a Parquet file of rows to each named input table in ``folder``, creating any missing tables."""
    for name, schema in tables.SCHEMAS.items():
        table_dir = folder / f"{name}.parquet"
        if name in rows or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                _make_arrow_table(schema, rows.get(name, [])),
                table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
            )
    return str(folder)


def _make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    spark_schema = StructType.fromDDL(schema)
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_round(round_id: int, **fields) -> dict:
    return {
        "round_id": round_id,
        "hub_id": 1,
        "title": f"Feira {round_id} (respostas)",
        "file_name": "Feira (respostas).csv",
        "layout": "wide",
        "delivery_date": date(2024, 5, 1),
        "headers": HEADERS,
        **fields,
    }


def make_response(
    response_id: int, nome: str | None = "Ana", answers: Sequence = ("1",), **fields
) -> dict:
    defaults = {"round_id": 1, "ts": "30/04/2024 08:00:00"}
    return {
        "response_id": response_id,
        "nome": nome,
        "answers": list(answers),
        **defaults,
        **fields,
    }


def make_export(
    export_id: int, round_id: int, csv_text: str | None, hour: int = 0
) -> dict:
    downloaded_at = datetime(2024, 5, 1, hour)
    return {
        "export_id": export_id,
        "round_id": round_id,
        "downloaded_at": downloaded_at,
        "csv_text": csv_text,
    }


def make_csv(records: Iterable[Sequence], line_terminator: str = "\r\n") -> str:
    """Serialize records as CSV, quoting any cell that contains a comma, a quote or a line break."""
    lines = []
    for record in records:
        csv.writer(buffer := io.StringIO()).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n") + line_terminator)
    return "".join(lines)


def make_sheet_csv(*orders: Sequence[str]) -> str:
    """Build the CSV text of a wide-layout form. Each order is a customer name followed by the answers."""
    rows = (
        ["30/04/2024 08:00:00", name, "", "", "", "", "", "", *answers]
        for name, *answers in orders
    )
    return make_csv([[*IDENTITY_HEADERS.values(), *HEADERS], *rows])


def make_rounds_df(spark: SparkSession, *rounds: dict) -> DataFrame:
    return make_df(spark, ROUNDS_SCHEMA, rounds)


def make_responses_df(spark: SparkSession, *responses: dict) -> DataFrame:
    return clean_responses(make_df(spark, RESPONSES_SCHEMA, responses))


def make_exports_df(spark: SparkSession, *exports: dict) -> DataFrame:
    return make_df(spark, EXPORTS_SCHEMA, exports)


def make_order_book(
    spark: SparkSession, rounds: list[dict], responses: list[dict], *baskets: Basket
) -> OrderBook:
    return OrderBook(
        Forms(make_rounds_df(spark, *rounds), baskets),
        make_responses_df(spark, *responses),
    )
