"""XML dump files with one element for each row, and CSV tables that give every character back.

A dump has each row on a line of its own, as an element whose attributes are the columns. So it is read as lines,
which Spark splits among tasks whatever the file's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXACT_CSV = {"header": True, "quote": '"', "escape": '"', "charToEscapeQuoteEscaping": "\0", "ignoreLeadingWhiteSpace": False,
             "ignoreTrailingWhiteSpace": False, "nullValue": "", "emptyValue": '""', "encoding": "UTF-8"}
ATTRIBUTE = r"""\s([^\s=<>"'/]+)\s*=\s*(?:"[^"]*"|'[^']*')"""


def read_xml_rows(spark: SparkSession, path: str, row: str = "row") -> DataFrame:
    """The ``<row …/>`` elements of a file, with a string column for every attribute that occurs in any of them.

    An absent attribute is null, an empty one an empty text. A file without rows gives a table without columns.
    """
    lines = spark.read.text(path).where(F.col("value").rlike(rf"^\s*<{row}[\s/>]"))
    names = lines.select(F.explode(F.array_distinct(F.regexp_extract_all("value", F.lit(ATTRIBUTE), F.lit(1)))).alias("name")).distinct()
    columns = sorted(r["name"] for r in names.collect())
    schema = T.StructType([T.StructField(f"_{c}", T.StringType()) for c in columns])
    parsed = lines.select(F.from_xml("value", schema, {"ignoreSurroundingSpaces": "false", "nullValue": "\0", "mode": "FAILFAST"}).alias("r"))
    return parsed.select(*[F.col("r")[f"_{c}"].alias(c) for c in columns])


def write_exact_csv(rows: DataFrame, path: str, file_rows: int = 500_000) -> None:
    """Write ``rows`` as CSV with headers; quotes are doubled, and an empty text is quoted while null is not.

    A text can hold line breaks, so such files can't be split when read. ``file_rows`` keeps each of them small.
    """
    rows.write.options(**EXACT_CSV, maxRecordsPerFile=file_rows).csv(path)


def read_exact_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What ``write_exact_csv`` has written, typed by ``schema``; columns are found by their names in the header."""
    # Nothing between two commas becomes a text that can't occur, so that it differs from an empty text in quotes.
    options = EXACT_CSV | {"nullValue": "\0", "emptyValue": "", "multiLine": True, "mode": "FAILFAST"}
    names = spark.read.options(**options).csv(path).columns
    texts = spark.read.options(**options).schema(T.StructType([T.StructField(n, T.StringType()) for n in names])).csv(path)
    return texts.select(*[(F.col(f.name) if f.name in names else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])
