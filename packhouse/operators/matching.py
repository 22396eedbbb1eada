"""Entity resolution for customer names, households and delivery addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.distributed.checkpoints import checkpoint
from packhouse.distributed.components import with_component_id
from packhouse.distributed.joins import null_safe_join, look_up
from packhouse.distributed.near_matches import find_one_edit_pairs
from packhouse.functions.addresses import (
    normalise_address,
    split_address,
    extract_street_identifiers,
)
from packhouse.functions.cells import normalise_text
from packhouse.functions.contacts import mail_key, phone_key
from packhouse.operators.orders import with_hub

_ADDRESS_KEY = ("hub_id", "street", "house_no")


def name_variants(responses: DataFrame, rounds: DataFrame) -> DataFrame:
    """Find name pairs within each hub that are at most one edit apart, ignoring case, accents and spacing."""
    names = checkpoint(
        with_hub(responses.filter("nome IS NOT NULL"), rounds)
        .groupBy("hub_id", "nome")
        .agg(F.count("*").alias("n"), F.min("response_id").alias("first_id"))
        .withColumn("text", normalise_text("nome"))
    )
    normalised = checkpoint(
        names.groupBy("hub_id", "text").agg(
            F.min("first_id").alias("id"), F.count("*").alias("n_names")
        )
    )
    exact_matches = normalised.filter("n_names > 1").selectExpr(
        "id AS id_a", "id AS id_b", "0 AS distance"
    )
    matches = exact_matches.unionByName(
        find_one_edit_pairs(normalised, ["hub_id"]).withColumn("distance", F.lit(1))
    )

    # Expand each pair of normalised names into its original spellings. Every distinct pair belongs in the output.
    spellings = null_safe_join(names, normalised, ["hub_id", "text"]).select(
        "id", F.struct("nome", "n"), "hub_id"
    )
    pairs = null_safe_join(matches, spellings.toDF("id_a", "one", "hub_id"), ["id_a"])
    pairs = null_safe_join(
        pairs, spellings.drop("hub_id").toDF("id_b", "other"), ["id_b"]
    )
    return (
        pairs.filter("distance = 1 OR one < other")
        .withColumns({"a": F.least("one", "other"), "b": F.greatest("one", "other")})
        .selectExpr(
            "hub_id",
            "a.nome AS nome_a",
            "b.nome AS nome_b",
            "distance",
            "a.n AS n_a",
            "b.n AS n_b",
        )
    )


def cluster_households(responses: DataFrame) -> DataFrame:
    """Assign each response to a household: a connected component over shared phone numbers and email addresses.

    Each phone number or email address uses its first response id as its node id. Most responses then
    produce only a self-loop, which keeps the graph much smaller than the input table.
    """
    keys = {"phone": phone_key("celular"), "mail": mail_key("email")}
    # Fall back to the response id when both keys are null, so these responses are not grouped as one contact.
    fallback_id = F.when(F.coalesce(*keys).isNull(), F.col("response_id"))
    contact_key = (*keys, "alone")
    keyed = checkpoint(
        responses.withColumns(keys).select(
            "response_id", "nome", *keys, fallback_id.alias("alone")
        )
    )
    contacts = checkpoint(
        keyed.groupBy(*contact_key, "nome").agg(
            F.min("response_id").alias("first_id"), F.count("*").alias("n")
        )
    )

    linked = contacts
    for key in keys:
        first_ids = (
            contacts.dropna(subset=key)
            .groupBy(key)
            .agg(F.min("first_id").alias(f"{key}_id"))
        )
        linked = null_safe_join(linked, first_ids, [key], "left")
    linked = checkpoint(
        linked.withColumn("node", F.coalesce("phone_id", "mail_id", "first_id"))
    )
    members = with_component_id(
        linked, "node", linked.select("phone_id", "mail_id"), "household_id"
    )

    household_sizes = members.groupBy("household_id").agg(
        F.sum("n").alias("n_responses"), F.count_distinct("nome").alias("n_names")
    )
    households = checkpoint(
        null_safe_join(
            members.select(*contact_key, "household_id").distinct(),
            household_sizes,
            ["household_id"],
        )
    )
    return look_up(keyed, households, contact_key, salt_by="response_id").drop(
        "nome", *contact_key
    )


def match_addresses(responses: DataFrame, rounds: DataFrame) -> DataFrame:
    """Resolve each response's address to a canonical address and count the slips sent there in the same round.

    Addresses match on hub, street and house number, ignoring case, accents, punctuation, abbreviations, flat
    numbers and directions. Within a district, street names may also differ by one edit. Responses without an address
    are dropped. ``doorstep`` is the most frequent spelling and ``doorstep_id`` is the address's first response id.
    """
    street, house_no = split_address(F.col("address"))
    addresses = checkpoint(
        with_hub(responses.filter("endereco IS NOT NULL"), rounds)
        .withColumn("address", normalise_address("endereco"))
        .withColumns({"street": street, "house_no": house_no})
        .select("response_id", "round_id", "nome", "endereco", "bairro", *_ADDRESS_KEY)
    ).filter("street != ''")
    matched = checkpoint(
        look_up(
            addresses,
            _build_canonical_addresses(addresses),
            _ADDRESS_KEY,
            salt_by="response_id",
        )
    )

    delivery_key = ("round_id", "doorstep_id")
    slip_counts = checkpoint(
        matched.groupBy(*delivery_key).agg(
            F.count_distinct(F.struct("nome")).alias("n_slips")
        )
    )
    return look_up(matched, slip_counts, delivery_key, salt_by="response_id").select(
        "response_id",
        "round_id",
        "hub_id",
        "nome",
        "endereco",
        "doorstep_id",
        "doorstep",
        "n_slips",
    )


def _build_canonical_addresses(addresses: DataFrame) -> DataFrame:
    """Build a checkpointed lookup from each distinct hub, street and house number to its canonical address."""
    most_common_district = normalise_text(
        F.max_by("bairro", F.struct(F.isnotnull("bairro"), "n", "bairro"))
    )
    spellings = checkpoint(
        addresses.groupBy(*_ADDRESS_KEY, "bairro")
        .agg(F.count("*").alias("n"), F.min("response_id").alias("id"))
        .groupBy(*_ADDRESS_KEY)
        .agg(
            F.sum("n").alias("n"),
            F.min("id").alias("id"),
            most_common_district.alias("district"),
        )
    )
    candidates = spellings.withColumns(
        {"text": F.col("street"), "marks": extract_street_identifiers("street")}
    )
    typo_pairs = find_one_edit_pairs(
        candidates, ["hub_id", "district", "house_no", "marks"]
    )
    resolved = with_component_id(spellings, "id", typo_pairs, "doorstep_id")

    most_common_spelling = F.max_by(
        F.concat_ws(", ", "street", "house_no"), F.struct("n", "street")
    )
    labels = resolved.groupBy("doorstep_id").agg(most_common_spelling.alias("doorstep"))
    return checkpoint(
        null_safe_join(
            resolved.select(*_ADDRESS_KEY, "doorstep_id"), labels, ["doorstep_id"]
        )
    )
