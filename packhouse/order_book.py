"""Shared definitions of the base DataFrames used by most jobs."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.distributed.checkpoints import checkpoint
from packhouse.distributed.concurrency import run_concurrently
from packhouse.distributed.joins import SHARD_COL, keys_with_shard
from packhouse.distributed.partitions import repartition_small_scan
from packhouse.distributed.sessions import moved_to
from packhouse.distributed.shards import in_shards
from packhouse.form import DEFAULT_SETTINGS, Basket, Settings
from packhouse.functions.cells import clean
from packhouse.operators import catalog, demand, downloads, orders, pricing, slips
from packhouse.sources.tables import Tables

_REPORTED_COLUMNS = (
    "round_id",
    "response_id",
    "item_no",
    "nome",
    "produto",
    "medida",
    "preco",
    "qt",
    "total",
)


def load_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Load and clean the responses from a folder of input tables."""
    return pricing.clean_responses(Tables(spark, folder).responses)


@dataclass(frozen=True)
class Forms:
    """The product catalog for a set of rounds, parsed from their form headers.

    ``stored_lists`` optionally holds the precomputed `item_lists` for exactly these rounds.
    """

    rounds: DataFrame
    baskets: tuple[Basket, ...] = ()
    settings: Settings = DEFAULT_SETTINGS
    folder: str | None = None
    stored_lists: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the forms from a folder of input tables."""
        tables = Tables(spark, folder)
        return cls(tables.rounds, tables.baskets, folder=folder)

    def reloaded(self) -> Self:
        """Return a copy with the rounds reloaded from the source folder, or ``self`` if there is no folder."""
        if self.folder is None:
            return self
        return self.with_rounds(Tables(self.rounds.sparkSession, self.folder).rounds)

    def with_rounds(self, rounds: DataFrame) -> Self:
        """Return a copy for the given rounds, with the same baskets and settings."""
        return replace(self, rounds=rounds, stored_lists=None)

    @cached_property
    def items(self) -> DataFrame:
        """One row per round and named item, with its parsed header fields."""
        return catalog.parse_item_headers(
            catalog.item_headers(
                repartition_small_scan(self.rounds, "round_id"),
                self.baskets,
                self.settings,
            )
        )

    @cached_property
    def offers(self) -> DataFrame:
        """One row per priced item, with names normalized across rounds."""
        return self.offer_lists.select("*", F.inline("items")).drop("items")

    @cached_property
    def item_lists(self) -> DataFrame:
        """One row per round with its items, materialized so that headers are parsed only once."""
        if self.stored_lists is not None:
            return self.stored_lists
        return checkpoint(
            pricing.build_price_lists(
                self.items, [], ["header", "listed", "produto", "medida"]
            )
        )

    @cached_property
    def offer_lists(self) -> DataFrame:
        """One checkpointed row per round with its offers."""
        offers = catalog.mark_repeated_products(catalog.product_offers(self.items))
        price_lists = pricing.build_price_lists(
            offers,
            ["hub_id", "delivery_date"],
            ["product", "unit", "promo", "repeated"],
        )
        return checkpoint(price_lists)


@dataclass(frozen=True)
class OrderBook:
    """Forms, their cleaned responses, and the DataFrames derived from them.

    With ``store_lines`` the order lines are priced once and checkpointed, for reports that read them
    several times.
    """

    forms: Forms
    responses: DataFrame
    store_lines: bool = False

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, *, store_lines: bool = False
    ) -> Self:
        """Load an order book from a folder of input tables."""
        return cls(
            Forms.load(spark, folder), load_responses(spark, folder), store_lines
        )

    @classmethod
    def load_customer(
        cls,
        spark: SparkSession,
        folder: str,
        name: str | None,
        *,
        store_lines: bool = False
    ) -> Self:
        """Load the responses for one exact name using predicate pushdown, and only the forms they reference.

        With ``store_lines`` the responses are also checkpointed, so the full table is scanned only once.
        """
        target_name = F.lit(name).cast("string")
        customer_responses = Tables(spark, folder).responses.filter(
            F.col("nome").contains(target_name) & (clean("nome") == target_name)
        )
        book = cls.for_arrivals(
            Forms.load(spark, folder),
            checkpoint(customer_responses) if store_lines else customer_responses,
        )
        return replace(book, store_lines=store_lines)

    @classmethod
    def from_downloads(
        cls,
        exports: DataFrame,
        latest_downloads: DataFrame,
        baskets: tuple[Basket, ...],
        settings: Settings = DEFAULT_SETTINGS,
    ) -> Self:
        """Build an order book from the result of `downloads.materialize_latest_downloads`.

        The files are read once, concurrently with header parsing.
        """
        forms = Forms(latest_downloads, baskets, settings)
        responses, _ = run_concurrently(
            latest_downloads.sparkSession,
            lambda: checkpoint(downloads.parse_responses(exports, latest_downloads)),
            lambda: forms.item_lists,
        )
        return cls(forms, responses)

    @classmethod
    def for_arrivals(cls, forms: Forms, raw_responses: DataFrame) -> Self:
        """Build an order book for a batch of new responses, dropping unreferenced forms to avoid parsing them."""
        referenced_rounds = forms.rounds.join(
            raw_responses.select("round_id").distinct(), "round_id", "left_semi"
        )
        return cls(
            forms.with_rounds(checkpoint(referenced_rounds)),
            pricing.clean_responses(raw_responses),
        )

    def for_rounds(self, condition: Column) -> Self:
        """Filter the forms by a condition. Responses to excluded rounds produce no lines or slips."""
        return replace(
            self, forms=self.forms.with_rounds(self.rounds.filter(condition))
        )

    def per_customer(
        self, transform: Callable[[Self], DataFrame], *, store: bool = True
    ) -> DataFrame:
        """Apply a transform that handles each customer of a round independently, such as rendering slips.

        The transform receives an order book sharded by customer, so no order lines are shuffled. If some customers have
        too many responses for a shard, it is also applied to an unsharded book of those. All transforms share these
        books and their checkpointed lines. Pass ``store=False`` if the transform's result is already materialized.
        """

        def apply_transform(part: Self) -> DataFrame:
            result = transform(part).drop(SHARD_COL)
            return checkpoint(result) if store else result

        spark = self.responses.sparkSession
        return moved_to(
            spark,
            *run_concurrently(
                spark, *(partial(apply_transform, part) for part in self._parts)
            )
        )

    @cached_property
    def _parts(self) -> list[Self]:
        shard_responses = partial(in_shards, self.responses, *slips.CUSTOMER_KEY)
        parts, _ = run_concurrently(
            self.responses.sparkSession, shard_responses, lambda: self.forms.item_lists
        )
        return [
            replace(self, responses=responses, store_lines=True) for responses in parts
        ]

    @property
    def rounds(self) -> DataFrame:
        """One row per round."""
        return self.forms.rounds

    @cached_property
    def answered(self) -> DataFrame:
        """One row per answer, joined to its catalog item."""
        return pricing.join_catalog(
            self.responses, self.forms.item_lists, self.forms.baskets
        )

    @cached_property
    def lines(self) -> DataFrame:
        """One row per answer, with its quantity and amount."""
        lines = pricing.price_lines(self.answered)
        return (
            checkpoint(lines.select(*keys_with_shard(lines, _REPORTED_COLUMNS)))
            if self.store_lines
            else lines
        )

    @cached_property
    def orders(self) -> DataFrame:
        """One row per response, with its order totals."""
        return orders.order_totals(self.responses, self.lines)

    @cached_property
    def slips(self) -> DataFrame:
        """One row per round and customer, with the header and footer data for their slip."""
        return slips.build_customer_slips(self.responses, self.lines, self.rounds)

    @cached_property
    def offered_lines(self) -> DataFrame:
        """One row per answer to an offer, with its quantity and amount."""
        return pricing.price_cells(
            pricing.join_catalog(
                self.responses, self.forms.offer_lists, self.forms.baskets
            )
        )

    @cached_property
    def comparable_lines(self) -> DataFrame:
        """One priced, checkpointed row per answer, with names normalized across rounds.

        Rows with a non-null price correspond to offers.
        """
        price_lists = checkpoint(
            pricing.build_price_lists(
                catalog.with_normalized_names(self.forms.items), [], ["product", "unit"]
            )
        )
        return checkpoint(
            pricing.price_cells(
                pricing.join_catalog(self.responses, price_lists, self.forms.baskets)
            )
        )

    @cached_property
    def purchases(self) -> DataFrame:
        """One row per billable line: an answer to an offer with a positive quantity."""
        return self.offered_lines.filter("qt > 0")

    @cached_property
    def calendar(self) -> DataFrame:
        """One row per round with responses, numbered within its hub."""
        return demand.round_calendar(self.responses, self.rounds)

    @cached_property
    def demand(self) -> DataFrame:
        """Sales per round and offered product, for rounds that have responses."""
        return demand.product_demand(self.calendar, self.forms.offers, self.purchases)
