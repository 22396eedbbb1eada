"""The service's input tables and their schemas."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from packhouse.form import FIXED_FIELDS, IDENTITY_FIELDS, Basket

WIDE_SHEET_WIDTH = 104
WIDE_ITEM_COLUMNS = tuple(
    f"x{number}" for number in range(len(IDENTITY_FIELDS) + 1, WIDE_SHEET_WIDTH + 1)
)

# Each ready-made basket is a form option and a sheet column, so the list is treated as configuration.
MAX_BASKETS = 1000


def string_columns_ddl(columns: Iterable[str]) -> str:
    """Return a DDL schema fragment that declares the given columns as strings."""
    return ", ".join(f"{column} string" for column in columns)


ROUNDS_SCHEMA = """round_id bigint, hub_id bigint, title string, file_name string, layout string,
    delivery_date date, closes_at timestamp_ntz, headers array<string>"""
RESPONSES_SCHEMA = f"response_id bigint, round_id bigint, {string_columns_ddl(FIXED_FIELDS)}, answers array<string>"
WIDE_SCHEMA = f"row_id bigint, round_id bigint, {string_columns_ddl(IDENTITY_FIELDS + WIDE_ITEM_COLUMNS)}"
EXPORTS_SCHEMA = (
    "export_id bigint, round_id bigint, downloaded_at timestamp_ntz, csv_text string"
)
BASKETS_SCHEMA = "basket string, slot bigint, choice_text string"
ZONES_SCHEMA = "zone_id bigint, cep_from int, cep_to int, fee decimal(12,2)"
LOTS_SCHEMA = (
    "lot_id bigint, delivery_date date, product string, unit string, qt decimal(12,1)"
)

SCHEMAS = {
    "form_rounds": ROUNDS_SCHEMA,
    "form_responses": RESPONSES_SCHEMA,
    "wide_responses": WIDE_SCHEMA,
    "form_exports": EXPORTS_SCHEMA,
    "basket_options": BASKETS_SCHEMA,
    "delivery_zones": ZONES_SCHEMA,
    "harvest_lots": LOTS_SCHEMA,
}


def read_baskets(basket_options: DataFrame) -> tuple[Basket, ...]:
    """Collect the ready-made baskets from a ``basket_options`` table, ordered by slot."""
    rows = basket_options.orderBy("slot").take(MAX_BASKETS + 1)
    if len(rows) > MAX_BASKETS:
        raise ValueError(f"a form cannot offer more than {MAX_BASKETS} ready baskets")
    return tuple(Basket(row.basket, row.choice_text) for row in rows)


@dataclass(frozen=True)
class Tables:
    """Reader for the input tables stored in a folder as ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    @cached_property
    def rounds(self) -> DataFrame:
        """One row per round, which is a single form for one hub and delivery date."""
        return self._read("form_rounds")

    @cached_property
    def responses(self) -> DataFrame:
        """One row per submission to a loaded round, with its answers as an array."""
        return self._read("form_responses")

    @cached_property
    def wide_responses(self) -> DataFrame:
        """One row per submission to an early round, in the sheet's original 104-column wide format."""
        return self._read("wide_responses")

    @cached_property
    def exports(self) -> DataFrame:
        """One row per sheet export, with the full CSV text."""
        return self._read("form_exports")

    @cached_property
    def zones(self) -> DataFrame:
        """Delivery fees by postal code range."""
        return self._read("delivery_zones")

    @cached_property
    def lots(self) -> DataFrame:
        """One row per harvest lot that growers supply for a delivery date."""
        return self._read("harvest_lots")

    @cached_property
    def baskets(self) -> tuple[Basket, ...]:
        """The ready-made baskets offered on basket forms."""
        return read_baskets(self._read("basket_options"))

    @property
    def paths(self) -> list[str]:
        """The input table paths, so jobs can avoid overwriting them."""
        return [self._path(table) for table in SCHEMAS]

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self._path(table))
