"""Erase the PII (names and contact details) of customers who have stopped ordering."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.distributed.joins import null_safe_join
from packhouse.sources.stored_table import StoredTable

PERSONAL_FIELDS = ("nome", "celular", "email", "endereco", "bairro", "cep")

# Non-PII join key that identifies an erased submission when it is reloaded.
_ROW_KEY = ("round_id", "source", "row_no", "ts")


def redact_lapsed_customers(
    responses: DataFrame, rounds: DataFrame, cutoff: date
) -> DataFrame:
    """Null the personal fields and set ``erased`` for customers whose rounds were all delivered before the cutoff.

    Customers are keyed by hub and name. Each submission with a null name is treated as a separate customer.
    """
    dated = null_safe_join(
        responses,
        rounds.select("round_id", "hub_id", "delivery_date"),
        ["round_id"],
        "left",
    )
    last_dates = (
        dated.filter("nome IS NOT NULL")
        .groupBy("hub_id", "nome")
        .agg(F.max("delivery_date").alias("last_day"))
    )
    should_erase = F.coalesce(
        F.col("erased") | (F.coalesce("last_day", "delivery_date") < cutoff),
        F.lit(False),
    )
    redacted_fields = {
        field: F.when(~should_erase, F.col(field)) for field in PERSONAL_FIELDS
    }
    # A recent submission implies an active customer, so only older rows are shuffled for the join on name.
    is_recent = F.coalesce(F.col("delivery_date") >= cutoff, F.lit(False))
    older = null_safe_join(
        dated.filter(~is_recent), last_dates, ["hub_id", "nome"], "left"
    )
    combined = older.unionByName(dated.filter(is_recent), allowMissingColumns=True)
    return combined.withColumns({**redacted_fields, "erased": should_erase}).select(
        *responses.columns
    )


def erase_lapsed(table: StoredTable, rounds: DataFrame, cutoff: date) -> list[str]:
    """Rewrite a consolidated responses table without lapsed customers' PII and return the directories left to delete.

    The cutoff is persisted first so that every later load enforces it. The new version is committed only once it is
    complete, so an interruption loses no data. Older versions are then never read, and those written by this run are
    removed. The library deletes nothing else, so directories from earlier runs are returned: they still contain PII,
    and erasure is complete only once the caller has deleted them. A rerun then writes nothing and returns no paths.
    """
    single_row = table.spark.range(1, numPartitions=1)
    _cutoffs_table(table).write(
        single_row.withColumn("cutoff", F.lit(cutoff)), load=cutoff.isoformat()
    )
    stored = table.read()
    redacted = redact_lapsed_customers(stored, rounds, cutoff)
    if (
        not table.is_compact()
        or redacted.filter("erased").count() > stored.filter("erased").count()
    ):
        table.rewrite(redacted)
    return table.discard_unused()


def reapply_erasures(
    submissions: DataFrame, rounds: DataFrame, table: StoredTable
) -> DataFrame:
    """Redact previously erased PII from submissions before they are written back to the table.

    The submissions must cover all of a hub's rounds to determine who has lapsed as of the latest stored cutoff. An
    erased row stays erased even if its customer has ordered since.
    """
    cutoffs = _cutoffs_table(table)
    if not cutoffs.exists():
        return submissions
    erased_keys = table.read().filter("erased").select(*_ROW_KEY, "erased")
    flagged = null_safe_join(submissions.drop("erased"), erased_keys, _ROW_KEY, "left")
    return redact_lapsed_customers(
        flagged, rounds, cutoffs.read().agg(F.max("cutoff")).first()[0]
    )


def _cutoffs_table(table: StoredTable) -> StoredTable:
    return StoredTable(table.spark, f"{table.path}_cutoffs", "cutoff date")
