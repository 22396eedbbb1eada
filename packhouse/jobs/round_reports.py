"""The main end-to-end job: build and publish reports from downloaded sheets."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse import form
from packhouse.distributed.checkpoints import checkpoint
from packhouse.distributed.concurrency import run_concurrently
from packhouse.distributed.joins import null_safe_join
from packhouse.jobs import intake, publishing
from packhouse.operators import downloads
from packhouse.operators.totals import audit_submissions
from packhouse.order_book import Forms, OrderBook
from packhouse.sources.stored_table import StoredTable


def audit_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of submission counts per customer for every round with reports."""
    schema = "round_id bigint, nome string, qt_dist_ts bigint, n_responses bigint"
    return StoredTable(
        spark, f"{output}/audit", schema, key=["round_id"], bucket_by="round_id"
    )


def build_reports(
    exports: DataFrame,
    rounds: DataFrame,
    baskets: tuple[form.Basket, ...],
    output: str,
    *,
    audit: bool = True,
    snapshots: bool = False,
    settings: form.Settings = form.DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish each round's reports from its latest valid download and return their materialized records.

    Rejected downloads are quarantined. ``audit`` also stores the submission audit, and ``snapshots``
    stages the source downloads as the rounds' snapshots.
    """
    latest = downloads.materialize_latest_downloads(
        intake.validate_and_quarantine(exports, rounds, output, settings)
    )
    return _build_outputs(
        exports,
        Forms(latest, baskets, settings),
        output,
        audit=audit,
        snapshots=snapshots,
        pin=True,
    )


def refresh_reports(
    exports: DataFrame,
    rounds: DataFrame,
    baskets: tuple[form.Basket, ...],
    output: str,
    run_no: int,
    settings: form.Settings = form.DEFAULT_SETTINGS,
) -> int:
    """Rebuild the rounds whose source download or basket prices have changed, and return the number rebuilt.

    Lineage is stored in the report index itself, so it cannot get out of sync with the reports. A round's three
    reports are replaced atomically, so an interrupted run never leaves it with mixed prices.
    """
    results = intake.validate_and_quarantine(exports, rounds, output, settings)
    stale_forms = _find_stale_forms(results, Forms(rounds, baskets, settings), output)
    if n_stale := stale_forms.rounds.count():
        _build_outputs(exports, stale_forms, output, run_no)
    return n_stale


def refresh_from_files(
    files: DataFrame,
    open_files: Callable[[DataFrame], DataFrame],
    forms: Forms,
    output: str,
    run_no: int,
) -> int:
    """Like `refresh_reports`, but read from a manifest or directory of sheets and also store the audit and snapshots.

    ``open_files`` loads a subset of ``files`` as stored downloads. It receives the unvalidated files and the current
    files of rounds that need rebuilding, each only once. If nothing has changed, no files are opened.
    """
    results = intake.read_validation_results(
        files, forms.rounds, output, forms.settings
    )
    validated_files = files.join(results, "export_id", "left_semi")
    new_exports = open_files(files.join(results, "export_id", "left_anti"))
    if not new_exports.isEmpty():
        results = results.unionByName(
            intake.validate_and_quarantine(
                new_exports, forms.rounds, output, forms.settings
            )
        )
    stale_forms = _find_stale_forms(results, forms, output)
    if n_stale := stale_forms.rounds.count():
        exports = new_exports.unionByName(
            open_files(
                validated_files.join(stale_forms.rounds, "export_id", "left_semi")
            )
        )
        _build_outputs(exports, stale_forms, output, run_no, audit=True, snapshots=True)
    return n_stale


def get_last_run_no(spark: SparkSession, output: str) -> int:
    """Return the run number of the last refresh that built any reports, or 0 if there is none."""
    return (
        publishing.index_table(spark, output)
        .read()
        .agg(F.max("built_in_run"))
        .first()[0]
        or 0
    )


def describe_reports(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per round with reports: the source download, the run that built them and their row counts."""
    sizes = {
        "slip_rows": form.SLIP_REPORT,
        "product_rows": form.PRODUCT_REPORT,
        "customer_rows": form.CUSTOMER_REPORT,
    }
    return (
        publishing.index_table(spark, output)
        .read()
        .groupBy("round_id", "export_id", "built_in_run")
        .agg(
            *(
                F.sum(F.when(F.col("report") == report, F.col("n_rows"))).alias(name)
                for name, report in sizes.items()
            )
        )
    )


def _find_stale_forms(results: DataFrame, forms: Forms, output: str) -> Forms:
    """Return the forms whose latest accepted download has no reports published at the current prices."""
    join_keys = ["round_id", "export_id", "basket_prices"]
    published = (
        publishing.index_table(results.sparkSession, output).read().select(*join_keys)
    )
    expected = downloads.get_latest_accepted(results).withColumn(
        "basket_prices", publishing.basket_prices(forms)
    )
    return forms.with_rounds(
        checkpoint(null_safe_join(expected, published, join_keys, "left_anti"))
    )


def _build_outputs(
    exports: DataFrame,
    forms: Forms,
    output: str,
    run_no: int | None = None,
    *,
    audit: bool = False,
    snapshots: bool = False,
    pin: bool = False,
) -> DataFrame:
    """Write the rounds' outputs and return their records. The index is written last, so a failure leaves them stale."""
    spark = exports.sparkSession
    book = OrderBook.from_downloads(
        exports, forms.rounds, forms.baskets, forms.settings
    )

    def store_side_outputs() -> None:
        if snapshots:
            intake.store_snapshots(exports, book.rounds, output)
        if audit:
            audit_table(spark, output).write(
                audit_submissions(book.responses), clear=book.rounds
            )

    (records, entries), _ = run_concurrently(
        spark,
        lambda: publishing.write_edition(book, output, run_no, pin=pin),
        store_side_outputs,
    )
    publishing.index_table(spark, output).write(entries)
    return records
