"""Cache parsed price lists across micro-batches so that a stream parses each form only once.

A form has about a hundred headers, while a batch may contain just one response to it. Each price list is stored with a
hash of all its inputs, so a corrected header or a changed basket price is reparsed and takes effect in the next batch.
A new version of this library invalidates the whole cache.
"""

from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from packhouse import __version__
from packhouse.distributed.checkpoints import checkpoint
from packhouse.order_book import Forms
from packhouse.sources.stored_table import StoredTable


def price_lists_table(table: StoredTable) -> StoredTable:
    """Return the cache table of all price lists used for a job's main table. A form with no items has a null list."""
    schema = """round_id bigint, form_digest string, items array<struct<item_no: int, basket_no: int,
        is_basket: boolean, is_pulp: boolean, preco: decimal(12,2), header: string, listed: boolean, produto: string,
        medida: string>>"""
    return StoredTable(
        table.spark, f"{table.path}_price_lists", schema, bucket_by="round_id"
    )


def with_cached_price_lists(forms: Forms, cache_table: StoredTable) -> Forms:
    """Return the forms with their cached item lists, first parsing and caching any that are missing."""
    cache_keys = forms.rounds.select("round_id", _hash_form(forms))
    cached = (
        checkpoint(cache_table.read_matching(cache_keys))
        if cache_table.exists()
        else cache_table.read()
    )
    unparsed = forms.with_rounds(forms.rounds.join(cached, "round_id", "left_anti"))
    if not unparsed.rounds.isEmpty():
        parsed = unparsed.rounds.select("round_id", _hash_form(forms)).join(
            unparsed.item_lists, "round_id", "left"
        )
        cache_table.write(parsed)
        cached = cached.unionByName(unparsed.item_lists, allowMissingColumns=True)
    return replace(forms, stored_lists=cached.drop("form_digest"))


def _hash_form(forms: Forms) -> Column:
    rules = F.lit(repr((forms.baskets, forms.settings.price_list, __version__))).alias(
        "rules"
    )
    return F.sha2(F.to_json(F.struct("layout", "headers", rules)), 256).alias(
        "form_digest"
    )
