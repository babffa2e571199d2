"""Fitted models kept in shared storage and found again by what they were fitted on."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.sources.tables import complete_folders, workspace_root, write_json_record


def fingerprint(rows: DataFrame) -> str:
    """A value that changes with any row, but not with the order or partitioning of the rows."""
    row = F.xxhash64(*rows.columns), F.xxhash64(F.lit(1), *rows.columns)
    sums = [F.coalesce(F.sum(x.cast("decimal(38, 0)")), F.lit(0)).cast("string") for x in row]
    return ":".join(map(str, rows.agg(F.count(F.lit(1)), *sums).first()))


def stored_model(spark: SparkSession, name: str, settings: dict, build: Callable[[str], None]) -> str:
    """The folder of the model ``name`` with exactly these settings; built on first use.

    ``settings`` must name all that the model depends on, with fingerprints of its input
    tables. ``build`` writes the model's tables into the folder it is given. A model counts
    once that has come to its end, so an interrupted build is never read.
    """
    key = hashlib.sha256(json.dumps(settings, sort_keys=True).encode()).hexdigest()[:32]
    parent = f"{workspace_root(spark)}/starling/models/{name}/{key}"
    finished = complete_folders(spark, parent, "finished-")
    if not finished:
        attempt = uuid.uuid4().hex[:12]
        build(f"{parent}/tables-{attempt}")
        write_json_record(spark, f"{parent}/finished-{attempt}", settings)
        finished = complete_folders(spark, parent, "finished-")
    return f"{parent}/tables-{finished[0].removeprefix('finished-')}"
