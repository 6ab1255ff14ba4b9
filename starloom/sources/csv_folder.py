"""Folders of arbitrary CSV files: one stored table per file, with types inferred from the values.

Every value tells which types it fits. A column's types are those that all its
values fit, so a bitwise AND over the values finds them in one aggregation,
whatever the order of the rows. Files with the same columns and types are
written by one job, each to a folder of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.sources.csv_extracts import FIELD_COUNT, decode_files, naive_time, records
from starloom.sources.tables import ModelStore

# In order of preference: the first type that fits all values of a column is taken.
TYPES = ["boolean", "bigint", "double", "date", "timestamp_ntz", "string"]


def as_type(value: Column, kind: str) -> Column:
    """A text as a value of a type, or NULL if it has another form."""
    if kind == "boolean":
        return F.when(F.lower(value).isin("true", "false"), F.lower(value) == "true")
    if kind == "bigint":
        return F.when(value.rlike(r"^-?[0-9]+$"), value.try_cast("bigint"))
    if kind == "double":
        return F.when(value.rlike(r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), value.try_cast("double"))
    if kind == "date":
        return F.when(value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(value, "yyyy-MM-dd"))
    return naive_time(value) if kind == "timestamp_ntz" else value


def fitting_types(value: Column) -> Column:
    """One bit for each type that a value fits."""
    return sum((F.when(as_type(value, kind).isNotNull(), 1 << k).otherwise(0) for k, kind in enumerate(TYPES)), F.lit(0))


def infer_columns(recs: DataFrame) -> DataFrame:
    """(path, position, column_name, column_type, table_rows, non_null_values) of every column of every file."""
    named = recs.where("record_number = 0").select("path", F.posexplode("fields").alias("position", "column_name"))
    values = recs.where("record_number > 0 AND size(fields) = size(header)").select("path", F.posexplode("fields").alias("position", "value"))
    found = values.groupBy("path", "position").agg(
        F.count("*").alias("table_rows"), F.count("value").alias("non_null_values"),
        F.bit_and(F.when(F.col("value").isNotNull(), fitting_types(F.col("value")))).alias("fits"))
    first = F.coalesce(*[F.when(F.col("fits").bitwiseAND(1 << k) > 0, F.lit(kind)) for k, kind in enumerate(TYPES)], F.lit("string"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("table_rows", "non_null_values")]
    return named.join(found, ["path", "position"], "left").select(
        "path", (F.col("position") + 1).alias("position"), F.coalesce("column_name", F.lit("")).alias("column_name"), first.alias("column_type"), *counts)


def stored_names(names: list[str]) -> list[str]:
    """Column names that a table can have: the header's, with the position added where one is empty or repeated."""
    folded = [n.lower() for n in names]
    return [n if n and folded.count(n.lower()) == 1 else f"{n}_{k}" for k, n in enumerate(names, 1)]


def load_csv_files(store: ModelStore, files: DataFrame, encoding: str | None = None) -> DataFrame:
    """Store each ``.csv`` file of a binary-file listing as a table of its own, and describe the tables' columns.

    The store names a table by its file's path. All tables of a run become
    visible together, and loading a file again replaces its table. Records with
    more or fewer fields than the header are quarantined.
    """
    spark, epoch = store.spark, store.latest()
    decoded = decode_files(files.where(F.col("path").endswith(".csv")), encoding)
    recs = records(decoded, header_rows=True)
    recs = store.read_paths([store.stage("csv_records", recs)], recs.schema)
    columns = infer_columns(recs)
    columns = store.read_paths([store.stage("csv_columns", columns)], columns.schema)
    layout = F.array_sort(F.collect_list(F.struct("position", "column_name", "column_type")))
    layouts = columns.groupBy("path").agg(layout.alias("layout"), F.max("table_rows").alias("rows"))
    alike: dict[tuple, dict[str, int]] = {}
    for r in layouts.collect():  # names and types only, as a catalog of the files holds them
        alike.setdefault(tuple(map(tuple, r.layout)), {})[r.path] = r.rows
    for own, paths in alike.items():
        names = stored_names([name for _, name, _ in own])
        typed = [as_type(F.get("fields", F.lit(k)), kind).alias(name) for k, (name, (_, _, kind)) in enumerate(zip(names, own))]
        same = spark.createDataFrame([(p,) for p in paths], "path string")
        rows = recs.where("record_number > 0 AND size(fields) = size(header)").join(same, "path", "left_semi")
        schema = rows.select(*typed).schema
        folder = store.stage("csv_tables", rows.select(*typed, F.md5("path").alias("source_file")), ["source_file"], append=True)
        numbers = {r.path: r.file for r in same.select("path", F.md5("path").alias("file")).collect()}
        for path, count in paths.items():
            epoch.tables[path] = [f"{folder}/source_file={numbers[path]}"] if count else []
            epoch.rows[path] = count
            epoch.schemas[path] = schema
    bad = recs.where("record_number > 0 AND size(fields) <> size(header)")
    epoch.tables["quarantine"] = [store.stage("quarantine", bad.select("path", "record_number", F.lit(FIELD_COUNT).alias("reason"), "raw_record"))]
    store.publish(epoch)
    table_name = F.regexp_extract("path", r"([^/]*)\.csv$", 1)
    return columns.select("path", table_name.alias("table_name"), "position", "column_name", "column_type", "table_rows", "non_null_values")
