"""Jobs over the provider's career records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.sources import records
from crease.sources.tables import read_table


def clean_batting_records(spark: SparkSession, base: str) -> DataFrame:
    """Usable typed provider batting records, one per player name."""
    return records.clean_batting_records(read_table(spark, base, "batting_records"))


def clean_bowling_records(spark: SparkSession, base: str) -> DataFrame:
    """Usable typed provider bowling records, one per player name."""
    return records.clean_bowling_records(read_table(spark, base, "bowling_records"))
