"""Raw JSON exports (one JSON object per line) to Parquet tables.

The site's exports are newline-delimited JSON. They are read with a declared
schema (fields missing from a line become null, extra fields are ignored,
malformed lines are kept aside in a corrupt-record column) and written as
Parquet, which later jobs read column by column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT = "_corrupt_record"


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of the JSON-lines files under ``path``, plus ``_corrupt_record`` for lines that are no JSON object.

    Times without an offset are UTC.
    """
    with_corrupt = StructType(schema.fields + [StructField(CORRUPT, StringType(), True)])
    options = {"mode": "PERMISSIVE", "timeZone": "UTC", "columnNameOfCorruptRecord": CORRUPT}
    # Lines are parsed one by one: Spark's JSON source would make rows of the objects in an array.
    lines = spark.read.text(path).where(F.trim("value") != "")
    rows = lines.select("value", F.from_json("value", with_corrupt, options).alias("row")).select("value", "row.*")
    return rows.withColumn(CORRUPT, F.when(F.ltrim("value").startswith("{"), F.col(CORRUPT)).otherwise(F.col("value"))).drop("value")


def json_to_table(spark: SparkSession, path: str, schema: StructType, table_path: str,
                  rejects_path: str | None = None) -> DataFrame:
    """Convert JSON-lines files to a Parquet table; malformed lines go to ``rejects_path``."""
    rows = read_json_lines(spark, path, schema).cache()
    good = rows.filter(F.col(CORRUPT).isNull()).drop(CORRUPT)
    good.write.mode("errorifexists").parquet(table_path)
    if rejects_path:
        rows.filter(F.col(CORRUPT).isNotNull()).select(CORRUPT).write.mode("errorifexists").parquet(rejects_path)
    rows.unpersist()
    return spark.read.schema(schema).parquet(table_path)
