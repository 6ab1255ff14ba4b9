"""Stored model tables: fixed schemas, column comments and all-or-nothing publishing.

A model store is a folder in shared storage. Each table version is written to
its own subfolder and never changed. A manifest, written by Spark as one small
dataset per epoch, names the folders that make up every table; readers take
the latest committed epoch. A new epoch is written only after the staged
tables pass their audits, so all tables of a run become visible together or
not at all, and a failed or interrupted run leaves the previous epoch in
place. Appending to a fact adds a folder to its list instead of rewriting it. A
dimension can be cut into parts by a hash of its natural key, each a folder of
its own, so that a batch rewrites only the parts that it touches.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starloom.session import new_run_dir

# A partition value with more rows than this is written by several tasks.
ROWS_PER_FILE = 5_000_000
# Keys are hashes as text, which this codec halves.
COMPRESSION = "zstd"

MANIFEST_TYPES = pa.schema(
    [("kind", pa.string()), ("name", pa.string()), ("paths", pa.list_(pa.string())), ("counts", pa.map_(pa.string(), pa.int64()))]
)


def with_comments(df: DataFrame, comments: dict[str, str]) -> DataFrame:
    """Attach a description to each named column; Parquet keeps it in the schema."""
    return df.select(
        *[
            F.col(c).alias(c, metadata={**df.schema[c].metadata, "comment": comments[c]}) if c in comments else F.col(c)
            for c in df.columns
        ]
    )


def comments_of(df: DataFrame) -> dict[str, str]:
    return {f.name: f.metadata.get("comment", "") for f in df.schema.fields}


@dataclass
class Epoch:
    """The published state of a store: table folders, row counts, applied batches and table schemas.

    ``costs`` says what the stages of the last applied batch took; it is not stored.
    """

    number: int
    tables: dict[str, list[str]] = field(default_factory=dict)
    rows: dict[str, int] = field(default_factory=dict)
    batches: dict[str, dict[str, int]] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)
    schemas: dict[str, StructType] = field(default_factory=dict)
    costs: dict = field(default_factory=dict)

    def copy(self) -> "Epoch":
        return Epoch(self.number, {k: list(v) for k, v in self.tables.items()}, dict(self.rows),
                     {k: dict(v) for k, v in self.batches.items()}, dict(self.marks), dict(self.schemas))


class ModelStore:
    """Versioned Parquet tables under ``root`` with manifest-based publishing.

    A store takes one writer at a time; any number of readers may use it.
    ``parts`` is the number of parts of a newly built versioned dimension: so
    many that one part fits a task, and at most a few thousand.
    """

    def __init__(self, spark: SparkSession, root: str, parts: int = 1):
        self.spark = spark
        self.root = root.rstrip("/")
        self.parts = parts

    # -- reading

    def latest(self) -> Epoch:
        """The latest committed epoch, or an empty epoch 0 for a new store."""
        try:
            manifests = self.spark.read.parquet(f"{self.root}/_manifests")
        except Exception as missing:
            if "PATH_NOT_FOUND" in str(missing) or "does not exist" in str(missing):
                return Epoch(0)
            raise
        top = manifests.agg(F.max("epoch")).first()[0]
        if top is None:
            return Epoch(0)
        epoch = Epoch(int(top))
        for row in manifests.where(F.col("epoch") == top).collect():
            if row.kind == "table":
                epoch.tables[row.name] = list(row.paths)
                epoch.rows[row.name] = int(row.counts["rows"])
            elif row.kind == "mark":
                epoch.marks[row.name] = int(row.counts["mark"])
            elif row.kind == "schema":
                epoch.schemas[row.name] = StructType.fromJson(json.loads(row.paths[0]))
            else:
                epoch.batches[row.name] = dict(row.counts)
        return epoch

    def read(self, table: str, epoch: Epoch | None = None, schema: StructType | None = None) -> DataFrame:
        """A table as the epoch names it: the union of its folders.

        The schema kept in the manifest also describes partition columns, which
        the files lack, and spares a look into every folder.
        """
        epoch = epoch or self.latest()
        schema = schema or epoch.schemas.get(table)
        rows = self.read_paths(epoch.tables[table], schema)
        # Spark drops the descriptions of partition columns on reading.
        comments = {f.name: f.metadata["comment"] for f in schema.fields if "comment" in f.metadata} if schema else {}
        return with_comments(rows, comments) if comments else rows

    def read_paths(self, paths: list[str], schema: StructType | None = None) -> DataFrame:
        """The rows of some folders of a table; without folders it is empty."""
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        # Folders split by day are opened one by one, as each has partitions of its own.
        if schema is None or schema.names[-1] == "date_key":
            return reduce(lambda a, b: a.unionByName(b), [reader.parquet(p) for p in paths])
        return reader.parquet(*paths)

    # -- dimensions in parts: the folder ``part_of_16=3`` holds the keys whose hash leaves 3 when divided by 16

    @staticmethod
    def part_of(key: str, parts: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")

    @staticmethod
    def parts_of(paths: list[str]) -> int:
        """The number of parts of a dimension with these folders."""
        folder = paths[0].rsplit("/", 1)[1]
        return int(folder.split("=")[0].removeprefix("part_of_")) if folder.startswith("part_of_") else 1

    @staticmethod
    def part_number(path: str) -> int:
        return int(path.rsplit("=", 1)[1])

    # -- writing

    def stage(
        self, table: str, df: DataFrame, partition_by: list[str] | None = None, append: bool = False, like: DataFrame | None = None
    ) -> str:
        """Write one immutable table version, or a part to append, and return its folder.

        The rows of a partition value go to one task, which writes one file for
        it. Values with very many rows are counted out to several tasks. The
        number of tasks is fixed, so that the folders of a small table are not
        all written by one. A part to append holds few values, so its tasks
        follow from its size. ``like`` has as many rows of each value, and is
        counted in place of rows that take long to compute.
        """
        path = f"{self.root}/{table}/{uuid.uuid4().hex}"
        if partition_by and append:
            df = df.hint("rebalance", *partition_by)
        elif partition_by:
            tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            large = (df if like is None else like).groupBy(*partition_by).agg(F.ceil(F.count("*") / ROWS_PER_FILE).alias("_files")).where("_files > 1")
            file = F.when(F.col("_files") > 1, F.pmod(F.xxhash64(*df.columns), F.col("_files")))
            df = df.join(F.broadcast(large), partition_by, "left").repartition(tasks, *partition_by, file).select(df.columns)
        writer = df.write.mode("errorifexists").option("compression", COMPRESSION)
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
        return path

    def stage_measured(
        self, table: str, df: DataFrame, measures: dict[str, str], partition_by: list[str] | None = None, drop: list[str] = ()
    ) -> tuple[str, dict[str, int]]:
        """Write rows and compute ``measures`` (SQL aggregates by name) over them on the way.

        Columns in ``drop`` serve the measures only and are not stored.
        """
        path, seen = f"{self.root}/{table}/{uuid.uuid4().hex}", Observation()
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        if measures:
            df = df.observe(seen, *[F.expr(sql).alias(name) for name, sql in measures.items()])
        writer = df.drop(*drop).write.mode("errorifexists").option("compression", COMPRESSION)
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
        return path, {name: int(seen.get.get(name) or 0) for name in measures}

    def stage_parts(
        self, table: str, df: DataFrame, key: str, parts: int, measures: dict[str, str], drop: list[str] = ()
    ) -> tuple[list[str], dict[str, int]]:
        """Write a dimension, or some parts of it, with one folder for each part."""
        if parts == 1:
            path, seen = self.stage_measured(table, df, measures, drop=drop)
            return [path], seen
        folder = f"part_of_{parts}"
        df = df.withColumn(folder, self.part_of(key, parts))
        path, seen = self.stage_measured(table, df, measures, [folder], drop)
        written = self.spark.read.schema(df.schema).parquet(path).select(folder).distinct().collect()  # at most one row per part
        return [f"{path}/{folder}={k}" for (k,) in sorted(written)], seen

    def publish(self, epoch: Epoch) -> Epoch:
        """Commit ``epoch`` as the manifest after the one it was read from.

        The write fails if an earlier run has committed that epoch since. Two
        runs that publish at the same moment are not kept apart.
        """
        number = epoch.number + 1
        rows = [("table", name, paths, [("rows", epoch.rows.get(name, 0))]) for name, paths in epoch.tables.items()]
        rows += [("batch", name, [], list(counts.items())) for name, counts in epoch.batches.items()]
        rows += [("mark", name, [], [("mark", mark)]) for name, mark in epoch.marks.items()]
        rows += [("schema", name, [schema.json()], []) for name, schema in epoch.schemas.items()]
        columns = dict(zip(MANIFEST_TYPES.names, zip(*rows)))
        manifest = self.spark.createDataFrame(pa.table({n: list(c) for n, c in columns.items()}, schema=MANIFEST_TYPES))
        manifest.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/_manifests/epoch={number}")
        epoch.number = number
        return epoch


def store_built(
    spark: SparkSession, name: str, table: DataFrame, quarantine: DataFrame | None = None, by: list[str] | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Store a built table, and next to it the rows rejected on the way, in a new folder; return what was stored.

    A table to be partitioned is first kept whole: it is read more than once on the way, and readers of all its rows
    need not open a folder for each partition. With ``like`` (see ``ModelStore.stage``) it is computed and stored once, which
    suits tables with few partitions.
    """
    store = ModelStore(spark, new_run_dir(spark, name))
    if by and like is None:
        table = store.read_paths([store.stage(f"{name}_unpartitioned", table)])
    path = store.stage(name, table, by, like=like)
    if quarantine is not None:
        store.stage(f"{name}_quarantine", quarantine)
    return table if by and like is None else store.read_paths([path], table.schema).select(table.columns)


def schema_with_comments(schema: StructType, comments: dict[str, str]) -> StructType:
    return StructType(
        [StructField(f.name, f.dataType, f.nullable, {**f.metadata, "comment": comments.get(f.name, "")})
         for f in schema.fields]
    )
