"""Data-quality operators: header checks, reference checks, key profiles, coercion audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemart.functions.coerce import coerce


def header_mismatch(header: Sequence[str], schema: T.StructType) -> tuple[list[str], list[str]]:
    """(registry columns missing from the header in registry order,
    header columns not in the registry in header order); names compare exactly."""
    wanted = [f.name for f in schema.fields]
    present = set(header)
    return [c for c in wanted if c not in present], [c for c in header if c not in set(wanted)]


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL reference equals no parent value (text compares exactly)."""
    keys = parent.select(F.col(f"`{parent_column}`").alias("_parent_key")).where(
        F.col("_parent_key").isNotNull())
    ref = F.col(f"`{column}`")
    return child.where(ref.isNotNull()).join(keys, ref == F.col("_parent_key"), "left_anti")


def key_profile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """How far ``df`` breaks a primary key, as one row.

    rows, distinct_keys, repeated_keys (keys on more than one row),
    extra_exact_rows (rows minus distinct whole rows) and conflicting_keys
    (keys carried by two or more different whole rows). NULL equals NULL.
    Two partial-then-final aggregations; a hot key is collapsed map-side.
    """
    others = [f for f in df.schema.fields if f.name not in keys]
    short = [f.name for f in others if isinstance(f.dataType, (T.NumericType, T.DatetimeType, T.BooleanType))]
    long = [f.name for f in others if f.name not in short]
    # Numbers and dates are compared as they are, which takes less room than a digest. One 256-bit digest stands for all long values.
    row = [F.col(f"`{c}`").alias(f"_value{i}") for i, c in enumerate(short)]
    if long:
        row.append(F.unhex(F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in long])), 256)).alias("_digest"))
    whole = df.groupBy(*[F.col(f"`{k}`") for k in keys], *row).agg(F.count(F.lit(1)).alias("_n"))
    per_key = whole.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_variants"))
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
        F.count(F.when(F.col("_rows") > 1, 1)).cast("bigint").alias("repeated_keys"),
        (F.coalesce(F.sum("_rows"), F.lit(0)) - F.coalesce(F.sum("_variants"), F.lit(0)))
        .cast("bigint").alias("extra_exact_rows"),
        F.count(F.when(F.col("_variants") > 1, 1)).cast("bigint").alias("conflicting_keys"))


def coercion_fill_counts(landed: DataFrame, schema: T.StructType) -> list[tuple[str, Column]]:
    """Per numeric schema column: an aggregate counting landed values that curation fills."""
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
    out = []
    for f in schema.fields:
        if isinstance(f.dataType, numeric) and f.name in landed.columns:
            parsed = coerce(F.col(f"`{f.name}`"), f.dataType, numeric_fill=False,
                            source_type=landed.schema[f.name].dataType)
            out.append((f.name, F.count(F.when(parsed.isNull(), 1)).cast("bigint")))
    return out



