"""Schema enforcement and lineage stamping for curation.

Landed columns are bound to the registry by name, never by position: a
reordered header changes nothing, extra columns are dropped, and missing
columns fail the table with an error naming all of them. Each column then gets
its type's coercion rule. The result is one projection, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemart.functions.coerce import coerce, data_type


class MissingColumnsError(ValueError):
    """A landed table lacks registry columns."""

    def __init__(self, table: str, missing: Sequence[str]):
        self.table = table
        self.missing = list(missing)
        super().__init__(f"{table}: missing columns {', '.join(self.missing)}")


def enforce_schema(df: DataFrame, schema: T.StructType, *, table: str = "table",
                   numeric_fill: bool = True, null_text: str | None = None,
                   date_formats: Sequence[str] = ()) -> DataFrame:
    """Return ``df`` with exactly the ``schema`` columns, in schema order, each coerced.

    ``numeric_fill=False`` keeps NULL where integers and doubles would become 0;
    ``null_text='None'`` writes NULL text as the word None.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnsError(table, missing)
    return df.select([
        coerce(F.col(f"`{f.name}`"), f.dataType, numeric_fill=numeric_fill, null_text=null_text,
               date_formats=date_formats, source_type=present[f.name]).alias(f.name)
        for f in schema.fields
    ])


def run_timestamp() -> datetime:
    """One UTC clock reading, taken once per run and shared by every table of the run."""
    return datetime.now(timezone.utc)


def add_lineage(df: DataFrame, source: str, ingest_ts: datetime | None = None) -> DataFrame:
    """Append ``ingest_ts`` (the same instant on every row) and ``source`` (a constant).

    The input DataFrame is not changed; a new one is returned.
    """
    ts = ingest_ts if ingest_ts is not None else run_timestamp()
    return df.withColumns({
        "ingest_ts": F.lit(ts).cast("timestamp"),
        "source": F.lit(source).cast("string"),
    })


def with_coerced(df: DataFrame, column: str, dtype: T.DataType | str, out: str, *,
                 numeric_fill: bool = True, null_text: str | None = None,
                 date_formats: Sequence[str] = ()) -> DataFrame:
    """Append ``out``: ``column`` coerced to ``dtype`` by the curation rule for that type."""
    target = data_type(dtype)
    source_type = df.schema[column].dataType
    return df.withColumn(out, coerce(F.col(f"`{column}`"), target, numeric_fill=numeric_fill,
                                     null_text=null_text, date_formats=date_formats,
                                     source_type=source_type))
