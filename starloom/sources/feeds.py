"""Reading the source feeds.

Each source arrives as a ``<name>_historical`` extract, taken once for the
initial load, and a ``<name>_daily`` extract holding one batch per
``extract_date``. Feeds are stored as Parquet, one table per name, in a folder
given by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEEDS = (
    "subscriptions",
    "accounts",
    "contents",
    "content_attributes",
    "accounts_subscription",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table by name, for example ``accounts_daily``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, folder: str, feed: str) -> tuple[DataFrame, DataFrame]:
    """The historical and daily extracts of one feed."""
    return read_table(spark, folder, f"{feed}_historical"), read_table(spark, folder, f"{feed}_daily")
