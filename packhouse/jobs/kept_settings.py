"""Persist form settings in the output directory so that an edit applies to all later runs.

Otherwise, a scheduled run that specifies no prices would reset every basket round to the default prices.
"""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from packhouse.form import DEFAULT_SETTINGS, Settings
from packhouse.sources.stored_table import StoredTable


@dataclass(frozen=True)
class Edit:
    """Optional ``settings`` that fully replace the stored ones, with ``prices`` applied as individual overrides."""

    settings: Settings | None = None
    prices: Mapping[str, str] = field(default_factory=dict)


def load_settings(spark: SparkSession, output: str) -> Settings:
    """Return the settings stored in the output directory, or the defaults if they have never been edited."""
    table = _settings_table(spark, output)
    return (
        Settings(**json.loads(table.read().first().settings))
        if table.exists()
        else DEFAULT_SETTINGS
    )


def apply_edit(spark: SparkSession, output: str, edit: Edit) -> Settings:
    """Apply the edit, persist the settings if they changed, and return them.

    Call this before building any reports, so that any later run can finish the work if this one is interrupted.
    """
    stored = load_settings(spark, output)
    base = edit.settings or stored
    updated = replace(base, basket_prices={**base.basket_prices, **edit.prices})
    if updated != stored:
        payload = F.lit(json.dumps(asdict(updated), ensure_ascii=False))
        _settings_table(spark, output).rewrite(
            spark.range(1, numPartitions=1).select(payload.alias("settings"))
        )
    return updated


def _settings_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/settings", "settings string")
