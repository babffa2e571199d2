"""CSV exchange that round-trips text exactly.

Fields holding the delimiter, quotes or line breaks are quoted (quotes
doubled inside), so they survive; a null is an unquoted empty field and an
empty string a quoted one (""), so the two stay distinct. Leading and trailing
blanks are kept, and timestamps carry microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}

# On read, an unquoted empty field becomes the parser's null marker and a
# quoted empty field the empty string. The marker is a string no text holds,
# so only unquoted empty fields turn into nulls.
_NULL_MARKER = "\u0000null\u0000"

READ_OPTIONS = {
    **CSV_OPTIONS,
    "nullValue": _NULL_MARKER,
    "emptyValue": "",
    "multiLine": "true",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


# ISO-8859-15 differs from ISO-8859-1 in eight code points; files in it are read
# as ISO-8859-1 and these characters are mapped to their ISO-8859-15 meaning.
_LATIN1_CHARS = "\u00a4\u00a6\u00a8\u00b4\u00b8\u00bc\u00bd\u00be"
_LATIN9_CHARS = "\u20ac\u0160\u0161\u017d\u017e\u0152\u0153\u0178"


def read_csv(
    spark: SparkSession, path: str, schema: StructType, encoding: str = "UTF-8", split_files: bool = False
) -> DataFrame:
    """Read CSV files with a header and a declared schema, in UTF-8, ISO-8859-1 or ISO-8859-15.

    Records may span lines. By default one task reads each file, which suits exports of
    many files, such as those of :func:`write_csv`. ``split_files`` lets many tasks read
    parts of one large file; it shuffles the rows, and gives the same ones.
    """
    latin9 = encoding.upper().replace("_", "-") in ("ISO-8859-15", "LATIN-9", "LATIN9")
    encoding = "ISO-8859-1" if latin9 else encoding
    if split_files:
        records = _records(spark, path, encoding)
        columns = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema.fields)
        df = records.select(F.from_csv("record", columns, READ_OPTIONS).alias("row")).select("row.*")
    else:
        df = spark.read.schema(schema).options(**{**READ_OPTIONS, "encoding": encoding}).csv(path)
    if latin9:
        df = df.select(*[
            F.translate(F.col(f.name), _LATIN1_CHARS, _LATIN9_CHARS).alias(f.name)
            if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in schema.fields
        ])
    return df


def _records(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """The records of CSV files as strings, without headers, found by many tasks for each file.

    A line begins a record if the quotes before it in its file are even in number. Each
    part of a file counts its own quotes and records; one row for each part then tells how
    many came before it. A carriage return at the end of a record belongs to the line's end.
    """
    part = ["file", "part"]
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("line"), F.decode(F.col("value").cast("binary"), encoding).alias("value"),
    )
    quotes = F.char_length("value") - F.char_length(F.replace("value", F.lit('"'), F.lit("")))
    lines = lines.withColumn("quotes", quotes)
    upto = Window.partitionBy(*part).orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumn("odd", (F.sum("quotes").over(upto) - F.col("quotes")) % 2)
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        lines.groupBy(*part).agg(F.sum("quotes").alias("quotes"), F.count("*").alias("lines"), F.sum("odd").alias("odd_lines"))
        .withColumn("inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)  # begins within quotes
        .withColumn("records", F.when(F.col("inside") == 1, F.col("odd_lines")).otherwise(F.col("lines") - F.col("odd_lines")))
        .select(*part, "inside", F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("before"))
    )
    begins = (F.col("odd") == F.col("inside")).cast("long")
    numbered = lines.join(parts, part).withColumn("number", F.col("before") + F.sum(begins).over(upto))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "line", "value"))), lambda x: x["value"]), "\n")
    return (
        numbered.where("number > 1").groupBy("file", "number").agg(F.regexp_replace(text, "\r$", "").alias("record"))
        .where("record <> ''").select("record")
    )


def csv_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV to ``path``, read it back, and fail if the row counts differ."""
    spark = df.sparkSession
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    expected, got = df.count(), back.count()
    if expected != got:
        raise ValueError(f"CSV round trip changed the row count: {expected} written, {got} read")
    return back
