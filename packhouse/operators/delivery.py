"""Delivery reporting: load, fees, payment totals and postal code repair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.distributed.joins import null_safe_join, broadcast_if_small
from packhouse.functions.cells import digits
from packhouse.functions.contacts import POSTCODE_DIGITS, valid_postcode
from packhouse.functions.sums import sum_or_zero, round_to_cents
from packhouse.operators.orders import with_hub

# Zones are looked up by sector, the first four digits of a postal code.
_SECTOR_SIZE = 10_000
_LAST_POSTCODE = 10**POSTCODE_DIGITS - 1


def payment_totals(slips: DataFrame) -> DataFrame:
    """Sum the amount to collect per round and payment method, using the rounded amounts printed on the slips."""
    return slips.groupBy("round_id", F.lower("payment_line").alias("payment")).agg(
        F.count("*").alias("n_slips"),
        F.count_if(F.isnull("total")).alias("n_void"),
        round_to_cents(sum_or_zero(round_to_cents("total"))).alias("amount"),
    )


def delivery_load(slips: DataFrame, rounds: DataFrame) -> DataFrame:
    """Count deliveries and lines per hub, day, district and delivery window."""
    deliveries = null_safe_join(
        slips.filter("n_packed > 0"),
        rounds.select("round_id", "hub_id", "delivery_date"),
        ["round_id"],
    )
    district = F.lower("bairro").alias("district")
    time_window = F.when(F.col("windowed"), F.lower("entrega")).alias("time_window")
    return deliveries.groupBy("hub_id", "delivery_date", district, time_window).agg(
        F.count("*").alias("n_drops"),
        F.sum("n_packed").alias("n_lines"),
        F.max("n_packed").alias("max_lines"),
    )


def delivery_fees(slips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each slip's delivery fee and amount due, using the narrowest zone that contains its postal code.

    The range lookup is an equi-join on the code's sector, followed by a filter over that sector's few zones.
    """
    postcode = F.col("code")
    narrowest_zone = F.get(
        F.filter("zones", lambda zone: postcode.between(zone.cep_from, zone.cep_to)), 0
    )
    slips_with_sector = (
        slips.select(
            "round_id", "nome", "cep", round_to_cents("total").alias("goods_total")
        )
        .withColumn("code", valid_postcode("cep").cast("int"))
        .withColumn("sector", F.floor(postcode / _SECTOR_SIZE))
    )
    return (
        null_safe_join(
            slips_with_sector,
            broadcast_if_small(_zones_by_sector(zones)),
            ["sector"],
            "left",
        )
        .withColumn("zone", narrowest_zone)
        .select("round_id", "nome", "cep", "zone.zone_id", "zone.fee", "goods_total")
        .withColumn("amount_due", round_to_cents(F.col("goods_total") + F.col("fee")))
    )


def postcode_repair(responses: DataFrame, rounds: DataFrame) -> DataFrame:
    """Return a ``proposed`` postal code and its ``basis`` for each response without a valid code.

    Prefer the response's own digits, then the hub's most common code for the address, then for the district.
    """
    responses_with_hub = with_hub(responses, rounds).withColumn(
        "code", valid_postcode("cep")
    )
    entered_digits = digits("cep")
    repaired = responses_with_hub.filter("code IS NULL").withColumn(
        "digits", F.when(F.length(entered_digits) == POSTCODE_DIGITS, entered_digits)
    )
    for basis, field in {"address": "endereco", "district": "bairro"}.items():
        lookup = _most_common_postcodes(responses_with_hub, field).withColumnRenamed(
            "code", basis
        )
        repaired = null_safe_join(
            repaired.withColumn("place", F.lower(field)),
            lookup,
            ["hub_id", "place"],
            "left",
        )
    bases = ("digits", "address", "district")
    return repaired.select(
        "response_id",
        "round_id",
        "cep",
        F.coalesce(*bases).alias("proposed"),
        F.coalesce(
            *(F.when(F.isnotnull(basis), basis) for basis in bases), F.lit("none")
        ).alias("basis"),
    )


def _zones_by_sector(zones: DataFrame) -> DataFrame:
    """Return the zones that overlap each sector, sorted narrowest first."""
    lower_bound = F.greatest("cep_from", F.lit(0))
    upper_bound = F.least("cep_to", F.lit(_LAST_POSTCODE))
    width = F.col("cep_to").cast("bigint") - F.col("cep_from")
    return (
        zones.filter(lower_bound <= upper_bound)
        .withColumn(
            "sector",
            F.explode(
                F.sequence(
                    F.floor(lower_bound / _SECTOR_SIZE),
                    F.floor(upper_bound / _SECTOR_SIZE),
                )
            ),
        )
        .groupBy("sector")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(width, "zone_id", "cep_from", "cep_to", "fee"))
            ).alias("zones")
        )
    )


def _most_common_postcodes(responses: DataFrame, field: str) -> DataFrame:
    """Return the most frequent valid code per hub and lowercased ``field``, breaking ties by the smallest code."""
    counts = (
        responses.dropna(subset=["code", field])
        .groupBy("hub_id", F.lower(field).alias("place"), "code")
        .count()
    )
    return counts.groupBy("hub_id", "place").agg(
        F.min_by("code", F.struct(-F.col("count"), "code")).alias("code")
    )
