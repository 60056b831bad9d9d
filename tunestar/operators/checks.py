"""Constraint reports.  They never block; guarded writes (see sources.catalog) do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, table: str, checks: list[tuple[str, str]]) -> DataFrame:
    """One pass over ``df``: per (target column, source column), rows and nulls.

    Output: table_name, column_name, rows_checked, null_rows.
    """
    agg = df.agg(
        F.count("*").alias("_rows"),
        *[F.count_if(F.col(src).isNull()).alias(f"_n{i}") for i, (_, src) in enumerate(checks)],
    )
    entries = F.array(
        *[
            F.struct(F.lit(target).alias("column_name"), F.col(f"_n{i}").alias("null_rows"))
            for i, (target, _) in enumerate(checks)
        ]
    )
    return agg.select(F.lit(table).alias("table_name"), F.col("_rows").alias("rows_checked"),
                      F.explode(entries).alias("_e")).select(
        "table_name", "_e.column_name", "rows_checked", "_e.null_rows"
    )


def repeated_or_null_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values occurring more than once, or null: table_name, key_value, occurrences."""
    counts = df.groupBy(key).agg(F.count("*").alias("occurrences"))
    return counts.where(F.col(key).isNull() | (F.col("occurrences") > 1)).select(
        F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"), "occurrences"
    )


def orphans(child: DataFrame, column: str, parent: DataFrame, key: str, reference: str) -> DataFrame:
    """Non-null child values without an equal parent key.

    Output: reference, checked, orphan_rows, distinct_orphans.  The parent is
    reduced to its distinct keys and outer-joined, so each child row is looked
    at once; null child values are never orphans.
    """
    keys = parent.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct().withColumn("_hit", F.lit(True))
    values = child.select(F.col(column).alias("_k")).where(F.col("_k").isNotNull())
    joined = values.join(keys, "_k", "left")
    missing = F.col("_hit").isNull()
    return joined.agg(
        F.count("*").alias("checked"),
        F.count_if(missing).alias("orphan_rows"),
        F.countDistinct(F.when(missing, F.col("_k"))).alias("distinct_orphans"),
    ).select(F.lit(reference).alias("reference"), "checked", "orphan_rows", "distinct_orphans")
