"""Schemas, unknown members and column descriptions of the star schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.keys import OPEN_END, UNKNOWN_KEY, WORLD_START

# Fixed schemas of the seven model tables; "NOT NULL" marks required columns.
TABLE_DDL = {
    "dim_subscription": (
        "subscription_key string NOT NULL, subscription_id bigint NOT NULL, subscription_name string NOT NULL, "
        "max_contents_per_month int NOT NULL, created_at timestamp_ntz NOT NULL, updated_at timestamp_ntz NOT NULL"
    ),
    "dim_account": (
        "account_key string NOT NULL, account_id bigint, account_name string NOT NULL, email string NOT NULL, "
        "created_at timestamp_ntz, updated_at timestamp_ntz, valid_from date NOT NULL, valid_to date, "
        "is_current boolean NOT NULL"
    ),
    "dim_content": (
        "content_key string NOT NULL, content_id bigint, title string NOT NULL, description string, "
        "content_type string NOT NULL, category string, duration int, created_at timestamp_ntz, "
        "updated_at timestamp_ntz, valid_from date NOT NULL, valid_to date, is_current boolean NOT NULL"
    ),
    "dim_date": (
        "date_key int NOT NULL, date date NOT NULL, year int, month int, day int, weekday string, "
        "is_weekend boolean, quarter int"
    ),
    "fact_content_creation": "content_key string NOT NULL, account_key string NOT NULL, date_key int NOT NULL",
    "fact_subscription_snapshot": (
        "account_key string NOT NULL, subscription_key string NOT NULL, date_key int NOT NULL"
    ),
    "fact_subscription_start": "account_key string NOT NULL, subscription_key string NOT NULL, date_key int NOT NULL",
}

PRIMARY_KEYS = {
    "dim_subscription": ["subscription_key"],
    "dim_account": ["account_key"],
    "dim_content": ["content_key"],
    "dim_date": ["date_key"],
    "fact_content_creation": ["content_key", "account_key", "date_key"],
    "fact_subscription_snapshot": ["account_key", "subscription_key", "date_key"],
    "fact_subscription_start": ["account_key", "subscription_key", "date_key"],
}

# What a version's key was made of and no later batch overwrites: versions with the same key agree in it.
VERSION_VALUES = {
    "dim_account": ["account_id", "account_name", "email", "created_at", "updated_at"],
    "dim_content": ["content_id", "content_type", "category", "duration", "created_at"],
}

# (fact table, fact column, dimension table, dimension column)
FOREIGN_KEYS = [
    ("fact_content_creation", "content_key", "dim_content", "content_key"),
    ("fact_content_creation", "account_key", "dim_account", "account_key"),
    ("fact_content_creation", "date_key", "dim_date", "date_key"),
    ("fact_subscription_snapshot", "account_key", "dim_account", "account_key"),
    ("fact_subscription_snapshot", "subscription_key", "dim_subscription", "subscription_key"),
    ("fact_subscription_snapshot", "date_key", "dim_date", "date_key"),
    ("fact_subscription_start", "account_key", "dim_account", "account_key"),
    ("fact_subscription_start", "subscription_key", "dim_subscription", "subscription_key"),
    ("fact_subscription_start", "date_key", "dim_date", "date_key"),
]

MODEL_TABLES = list(TABLE_DDL)

# Column descriptions stored with each table's schema.
COLUMN_COMMENTS = {
    "dim_subscription": {
        "subscription_key": "Surrogate key: MD5 hash of id, name, quota and both times; recomputed on a Type 1 overwrite",
        "subscription_id": "Natural key of the plan in the source system; -1 for the unknown member",
        "subscription_name": "Plan name (SCD Type 1: overwritten in place)",
        "max_contents_per_month": "Monthly quota of new contents (SCD Type 1: overwritten in place)",
        "created_at": "When the plan was created in the source system (SCD Type 1)",
        "updated_at": "When the plan was last updated in the source system (SCD Type 1)",
    },
    "dim_account": {
        "account_key": "Surrogate key: MD5 hash of id, name, email and both times of the version's opening row",
        "account_id": "Natural key of the account in the source system",
        "account_name": "Account name (SCD Type 2: a change opens a new version)",
        "email": "Email address of the account (SCD Type 2: a change opens a new version)",
        "created_at": "When the account was created in the source system",
        "updated_at": "When the source row that opened this version was updated",
        "valid_from": "First day this version is valid, inclusive (SCD Type 2)",
        "valid_to": "Last day this version is valid, inclusive; 9999-12-31 while open (SCD Type 2)",
        "is_current": "True for the account's current version",
    },
    "dim_content": {
        "content_key": "Surrogate key: MD5 hash of id, attributes and both times of the version, NULL written as 'NA'",
        "content_id": "Natural key of the content in the source system",
        "title": "Title of the content (SCD Type 1: overwritten in every version)",
        "description": "Description of the content (SCD Type 1: overwritten in every version)",
        "content_type": "Kind of content such as video or podcast (SCD Type 2: a change opens a new version)",
        "category": "Category from the attribute feed (SCD Type 2: a change opens a new version)",
        "duration": "Duration in whole minutes from the attribute feed (SCD Type 2: a change opens a new version)",
        "created_at": "When the content was created in the source system",
        "updated_at": "When the content was last changed, by a content or attribute row",
        "valid_from": "First day this version is valid, inclusive (SCD Type 2)",
        "valid_to": "Last day this version is valid, inclusive; 9999-12-31 while open (SCD Type 2)",
        "is_current": "True for the content's current version",
    },
    "dim_date": {
        "date_key": "Primary key: the day as the integer yyyyMMdd",
        "date": "The calendar day",
        "year": "Calendar year",
        "month": "Month of the year, 1 to 12",
        "day": "Day of the month",
        "weekday": "Day of the week as text, '0' for Sunday to '6' for Saturday",
        "is_weekend": "True on Saturdays and Sundays",
        "quarter": "Quarter of the year, 1 to 4",
    },
    "fact_content_creation": {
        "content_key": "Foreign key to dim_content: the version valid on the creation day",
        "account_key": "Foreign key to dim_account: the publishing account's version valid on the creation day",
        "date_key": "Foreign key to dim_date: the creation day as yyyyMMdd",
    },
    "fact_subscription_snapshot": {
        "account_key": "Foreign key to dim_account: the version valid on the plan's start day",
        "subscription_key": "Foreign key to dim_subscription",
        "date_key": "Foreign key to dim_date: the snapshot day as yyyyMMdd",
    },
    "fact_subscription_start": {
        "account_key": "Foreign key to dim_account: the version valid on the plan's start day",
        "subscription_key": "Foreign key to dim_subscription",
        "date_key": "Foreign key to dim_date: the plan's start day as yyyyMMdd",
    },
}


def schema_of(table: str) -> StructType:
    return StructType.fromDDL(TABLE_DDL[table])


def required_columns(table: str) -> list[str]:
    return [f.name for f in schema_of(table).fields if not f.nullable]


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast and order a DataFrame to a model table's columns."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema_of(table).fields])


def _one_row(spark: SparkSession, values: dict, table: str) -> DataFrame:
    """A typed one-row DataFrame; times go through text so no session zone applies."""
    fields = schema_of(table).fields

    def literal(v):
        return F.lit(v.isoformat(sep=" ") if isinstance(v, dt.datetime) else v)

    return spark.range(1).select(*[literal(values[f.name]).cast(f.dataType).alias(f.name) for f in fields])


_EPOCH = dt.datetime(1900, 1, 1)


def unknown_subscription(spark: SparkSession) -> DataFrame:
    """The plan dimension's unknown member."""
    return _one_row(
        spark,
        {
            "subscription_key": UNKNOWN_KEY,
            "subscription_id": -1,
            "subscription_name": "No Aplica",
            "max_contents_per_month": 0,
            "created_at": _EPOCH,
            "updated_at": _EPOCH,
        },
        "dim_subscription",
    )


def unknown_account(spark: SparkSession) -> DataFrame:
    """The account dimension's unknown member."""
    return _one_row(
        spark,
        {
            "account_key": UNKNOWN_KEY,
            "account_id": None,
            "account_name": "No Aplica",
            "email": "na@example.com",
            "created_at": None,
            "updated_at": None,
            "valid_from": WORLD_START,
            "valid_to": OPEN_END,
            "is_current": True,
        },
        "dim_account",
    )


def unknown_content(spark: SparkSession) -> DataFrame:
    """The content dimension's unknown member."""
    return _one_row(
        spark,
        {
            "content_key": UNKNOWN_KEY,
            "content_id": None,
            "title": "No Aplica",
            "description": None,
            "content_type": "NA",
            "category": None,
            "duration": None,
            "created_at": _EPOCH,
            "updated_at": _EPOCH,
            "valid_from": WORLD_START,
            "valid_to": OPEN_END,
            "is_current": True,
        },
        "dim_content",
    )
