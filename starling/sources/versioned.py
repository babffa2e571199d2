"""Tables that a rerun replaces, and that can be updated part by part.

Rows are written to a new folder each time, in parts given by partition columns. A small
record, written last, names the folder that holds each part; the newest finished record is
what readers see. So a run that stops half-way changes nothing, a rerun replaces the rows
instead of adding to them, and an update writes only the parts it touches. Folders that no
record names any more can be removed by the user. A table has one writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections import defaultdict
from collections.abc import Callable
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from starling.sources.tables import complete_folders, workspace_root, write_json_record, write_parquet

BUCKET = "_bucket"


def shared_table(spark: SparkSession, name: str, tables_dir: str) -> str:
    """Where the table ``name`` derived from the raw tables in ``tables_dir`` lives."""
    return f"{workspace_root(spark)}/starling/tables/{name}-{hashlib.sha256(tables_dir.encode()).hexdigest()[:12]}"


class VersionedTable:
    """A table under ``path`` in parts with equal values in the columns ``parts``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, parts: list[str]):
        self.spark, self.path, self.schema, self.parts = spark, path, schema, parts

    def record(self) -> dict:
        """The current version: its number, [*part, folder] of each part, and the writer's note."""
        finished = complete_folders(self.spark, self.path, "version-")
        if not finished:
            return {"version": -1, "parts": [], "note": None}
        return json.loads(self.spark.read.text(f"{self.path}/{finished[-1]}").first()[0])

    def read(self, where: Callable[[list], bool] = lambda part: True) -> DataFrame:
        """The current rows of all parts, or of those that ``where`` accepts."""
        folders = defaultdict(list)
        for *part, folder in self.record()["parts"]:
            if where(part):
                folders[folder].append(part)
        out = self.spark.createDataFrame([], self.schema)
        for folder, own in sorted(folders.items()):
            rows = self.spark.read.schema(self.schema).parquet(f"{self.path}/{folder}")
            # By values of partition columns, so that no other part of the folder is read.
            wanted = [reduce(and_, [F.col(name) == value for name, value in zip(self.parts, part, strict=True)]) for part in own]
            out = out.unionByName(rows.where(reduce(or_, wanted) if len(self.parts) > 1 else F.col(self.parts[0]).isin([p for p, in own])))
        return out

    def write(self, rows: DataFrame, replaces: Callable[[list], bool] = lambda part: True, note: object = None) -> None:
        """Make ``rows`` the contents of their parts; other parts that ``replaces`` accepts become empty."""
        old = self.record()
        folder = f"rows-{uuid.uuid4().hex}"
        write_parquet(rows.select(*self.schema.names), f"{self.path}/{folder}", self.parts)
        new = self.spark.read.schema(self.schema).parquet(f"{self.path}/{folder}").select(*self.parts).distinct().collect()
        new = [list(part) for part in new]
        kept = [part for part in old["parts"] if part[:-1] not in new and not replaces(part[:-1])]
        record = {"version": old["version"] + 1, "parts": kept + [[*part, folder] for part in new], "note": note}
        write_json_record(self.spark, f"{self.path}/version-{record['version']:09d}-{uuid.uuid4().hex[:8]}", record)


class KeyedTable:
    """A table in hash buckets of its key, so that an update rewrites only the buckets it touches."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str):
        self.key, self.schema = key, schema
        self.table = VersionedTable(spark, path, StructType([*schema.fields, StructField(BUCKET, IntegerType())]), [BUCKET])

    def _write(self, rows: DataFrame, buckets: int, replaces: Callable[[list], bool], note: object) -> None:
        rows = self._in_buckets(rows, buckets).repartition(BUCKET)
        self.table.write(rows, replaces, {"buckets": buckets, "note": note})

    def _in_buckets(self, rows: DataFrame, buckets: int) -> DataFrame:
        return rows.withColumn(BUCKET, F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int"))

    def note(self) -> object:
        """What the last writer noted; null before the first."""
        return (self.table.record()["note"] or {}).get("note")

    def exists(self) -> bool:
        return self.table.record()["version"] >= 0

    def read(self) -> DataFrame:
        return self.table.read().drop(BUCKET)

    def replace(self, rows: DataFrame, buckets: int, note: object = None) -> None:
        """Make ``rows`` the whole table, in so many buckets."""
        self._write(rows, buckets, lambda part: True, note)

    def upsert(self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], note: object = None) -> None:
        """Rewrite the buckets of ``changes``: ``merge(rows, changes)`` gives their new rows."""
        buckets = self.table.record()["note"]["buckets"]
        touched = {row[0] for row in self._in_buckets(changes, buckets).select(BUCKET).distinct().collect()}
        rows = self.table.read(lambda part: part[0] in touched).drop(BUCKET)
        self._write(merge(rows, changes), buckets, lambda part: part[0] in touched, note)
