"""The landing zone: headered CSV text, one folder of part files per table.

Writing keeps every value's text exactly: no trimming, NULL as an empty field,
empty text as ``""``, fields with commas, quotes, CR or LF quoted and inner
quotes doubled, dates as ``yyyy-MM-dd``. Reading takes every column as text,
with quoted line breaks kept inside one field.

Multi-line CSV cannot be split inside a file, so read parallelism comes from
the number of part files; the writer caps records per file to keep files many
and small enough, and never funnels a table into one file.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lakemart import schemas

# Options that make Spark's CSV writer lossless for text.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "lineSep": "\n",
}

# Options that read landing CSV back as text. The NULL marker is a control
# character no value uses, so an unquoted empty field reads as NULL while a
# quoted empty field ("") reads as empty text.
CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "mode": "FAILFAST",
}


def write_landing(df: DataFrame, path: str, mode: str = "overwrite",
                  records_per_file: int = schemas.DEFAULT_RECORDS_PER_FILE) -> None:
    """Write ``df`` as headered CSV part files under ``path``, replacing what was there."""
    (df.write.mode(mode)
       .options(**CSV_WRITE_OPTIONS)
       .option("maxRecordsPerFile", records_per_file)
       .csv(path))


def empty_landing(spark: SparkSession, path: str) -> None:
    """Replace an earlier snapshot by one without header and rows, which no reader accepts as a table."""
    try:
        spark.read.text(path)
    except AnalysisException:
        return  # nothing has landed there
    spark.createDataFrame([], "value string").write.mode("overwrite").text(path)


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read a landing folder (or a single CSV file) with every column as text."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(path)


def landed_header(spark: SparkSession, path: str) -> list[str]:
    """Column names in a landed header, in file order (reads only the header)."""
    return list(read_landing(spark, path).columns)
