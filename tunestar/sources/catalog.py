"""Stored tables in Spark's catalog, with one-commit replace and guarded writes.

Each table is an external Parquet table whose location is a version folder
``<root>/<table>/v-<id>``.  Replacing a table writes a complete new version
folder and then switches the table's location with one ``ALTER TABLE ... SET
LOCATION`` statement, so readers see the old rows or the new rows, never an
empty or half-written table; if the write fails, the location never moves.
Appends use ``insertInto``, whose job commit adds all of a write's files or
none.

Every write projects the rows onto the table's schema by position and guards
the declared not-null columns with ``raise_error``: a null fails the write
before its commit, so nothing is added.

A table property ``tunestar.stamp`` records what produced the current version
(for example a fingerprint of the inputs), which lets a restarted job skip
tables that are already complete.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.config import delete_folder
from tunestar.specs import TableSpec

STAMP = "tunestar.stamp"
REQUIRED = "tunestar.required"  # names of the columns that refuse nulls
NEXT_ID = "tunestar.next_id"  # the table's version and its first free surrogate key

# Version folders that this process created, with their storage; only these are ever deleted.
_CREATED: set[str] = set()
_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_ident(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def guard_not_null(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Project ``df`` onto ``spec`` (by name) with a runtime error on required nulls."""
    cols = []
    for field in spec.schema.fields:
        c = F.col(field.name).cast(field.dataType)
        if field.name in spec.not_null:
            c = F.coalesce(c, F.raise_error(F.lit(f"{spec.name}.{field.name} holds a null")))
        cols.append(c.alias(field.name))
    return df.select(*cols)


class Warehouse:
    """A database of versioned external Parquet tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = _check_ident(database)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}'")

    # -- names and metadata ---------------------------------------------------
    def qualified(self, table: str) -> str:
        return f"{self.database}.{_check_ident(table)}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def location(self, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table)}").collect()
        for r in rows:
            if r["col_name"] == "Location":
                return r["data_type"]
        raise RuntimeError(f"no location for {table}")

    def property(self, table: str, name: str) -> str | None:
        if not self.exists(table):
            return None
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").collect()
        return {r["key"]: r["value"] for r in rows}.get(name)

    def set_property(self, table: str, name: str, value: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} SET TBLPROPERTIES ('{name}' = '{value}')")

    def stamp(self, table: str) -> str | None:
        return self.property(table, STAMP)

    def set_stamp(self, table: str, stamp: str) -> None:
        self.set_property(table, STAMP, stamp)

    def reserve_ids(self, table: str, column: str, n: int) -> int:
        """The first of ``n`` surrogate keys that no row of ``table`` has or will get.

        The next free key is kept as a table property, so the stored keys are read
        only once for each version of the table.  Keys that a failed write had
        reserved stay unused.
        """
        version = self.location(table)
        kept = (self.property(table, NEXT_ID) or "").rpartition(" ")
        if kept[0] == version:
            first = int(kept[2])
        else:
            top = self.read(table).agg(F.max(column)).first()[0]
            first = 0 if top is None else top + 1
        self.set_property(table, NEXT_ID, f"{version} {first + n}")
        return first

    def _new_version(self, table: str) -> str:
        path = f"{self.root}/{table}/v-{uuid.uuid4().hex}"
        _CREATED.add(self._with_storage(path))
        return path

    # -- definition -----------------------------------------------------------
    def _ddl(self, spec: TableSpec, location: str, name: str | None = None,
             buckets: int | None = None, partition_by: tuple[str, ...] = ()) -> str:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
        parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        required = f" TBLPROPERTIES ('{REQUIRED}' = '{','.join(spec.not_null)}')" if spec.not_null else ""
        clustered = ""
        if buckets and spec.bucket_by:
            sorted_by = f" SORTED BY ({', '.join(spec.sort_by)})" if spec.sort_by else ""
            clustered = f" CLUSTERED BY ({spec.bucket_by}){sorted_by} INTO {int(buckets)} BUCKETS"
        return (
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name or spec.name)} ({cols}) USING parquet"
            f"{parts}{clustered} LOCATION '{location}'{required}"
        )

    def create(self, spec: TableSpec, buckets: int | None = None, partition_by: tuple[str, ...] = ()) -> None:
        """Create ``spec``'s table, empty, unless it exists.

        With ``buckets`` the table is hashed on its bucket column (and sorted
        within buckets on its sort columns), so later joins on that column
        between tables with the same bucket count need no shuffle.
        """
        if self.exists(spec.name):
            return
        self.spark.sql(self._ddl(spec, self._new_version(spec.name), buckets=buckets, partition_by=partition_by))

    def overwrite_partitions(self, spec: TableSpec, df: DataFrame) -> None:
        """Replace only the partitions that ``df`` holds rows for (dynamic overwrite).

        Other partitions are neither read nor rewritten.
        """
        rows = guard_not_null(df, spec)
        previous = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            rows.write.insertInto(self.qualified(spec.name), overwrite=True)
        finally:
            self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
        self.spark.sql(f"REFRESH TABLE {self.qualified(spec.name)}")

    def clear_partition(self, table: str, column: str, value: str) -> None:
        """Remove every row of one partition (a static overwrite with no rows)."""
        schema = self.read(table).drop(column).schema
        view = f"_empty_{uuid.uuid4().hex[:12]}"
        self.spark.createDataFrame([], schema).createOrReplaceTempView(view)
        try:
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.qualified(table)} PARTITION ({_check_ident(column)} = '{value}') "
                f"SELECT * FROM {view}"
            )
        finally:
            self.spark.catalog.dropTempView(view)
        self.spark.sql(f"REFRESH TABLE {self.qualified(table)}")

    def drop(self, table: str) -> None:
        """Drop ``table``; its files go with it if this process wrote them."""
        location = self.location(table) if self.exists(table) else None
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")
        if location:
            self._remove_if_created(location)

    def required_columns(self, table: str) -> list[str]:
        """Columns of the stored table that refuse nulls."""
        return [c for c in (self.property(table, REQUIRED) or "").split(",") if c]

    def reset(self, tables: tuple[TableSpec, ...]) -> None:
        """Drop ``tables`` (referencing tables first), then create them empty (referenced first).

        ``tables`` is given parents first, as in ``specs.ALL_TABLES``' order
        reversed for the star: dimensions before the fact.
        """
        for spec in reversed(tables):
            self.drop(spec.name)
        for spec in tables:
            self.create(spec)

    def remove_unused(self) -> list[str]:
        """Delete version folders that no table uses, as failed writes leave them.

        Folders that other processes wrote stay; they are returned, as their rows
        are still on storage.  Nobody else may write to the tables meanwhile.
        """
        used = [self._with_storage(self.location(t)) for t in self.tables()]
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/*/v-*")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        unused = [p for p in (f.getPath().toString() for f in found) if not any(f"{u}/".startswith(f"{p}/") for u in used)]
        own = [p for p in unused if p in _CREATED]
        for path in own:
            self._remove_if_created(path)
        return sorted(set(unused).difference(own))

    def tables(self) -> list[str]:
        """Names of the tables currently in this database."""
        return sorted(t.name for t in self.spark.catalog.listTables(self.database))

    # -- writes -----------------------------------------------------------------
    def replace(self, spec: TableSpec, df: DataFrame, stamp: str | None = None,
                buckets: int | None = None, sort_within: tuple[str, ...] = ()) -> None:
        """Swap the table's rows for ``df``'s rows in one commit.

        The new version is written in full first; only then does the table's
        location change.  The replaced version folder is removed when this
        process created it.  ``sort_within`` sorts rows inside each file so
        Parquet min/max statistics let range filters skip row groups.
        """
        self.create(spec, buckets=buckets)
        rows = guard_not_null(df, spec)
        target = self._new_version(spec.name)
        if buckets and spec.bucket_by:
            staging = f"{spec.name}__{uuid.uuid4().hex[:12]}"
            self.spark.sql(self._ddl(spec, target, name=staging, buckets=buckets))
            try:
                # One task per bucket writes one file per bucket.
                rows.repartition(int(buckets), spec.bucket_by).write.insertInto(self.qualified(staging))
            finally:
                self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(staging)}")
        else:
            if sort_within:
                rows = rows.sortWithinPartitions(*sort_within)
            rows.write.parquet(target)
        old = self.location(spec.name)
        self.spark.sql(f"ALTER TABLE {self.qualified(spec.name)} SET LOCATION '{target}'")
        self.spark.sql(f"REFRESH TABLE {self.qualified(spec.name)}")
        if stamp is not None:
            self.set_stamp(spec.name, stamp)
        self._remove_if_created(old)

    def new_folder(self, label: str) -> str:
        """A fresh folder below the warehouse root, owned by this process."""
        return self._new_version(_check_ident(label))

    def adopt(self, spec: TableSpec, folder: str, stamp: str | None = None) -> None:
        """Make ``folder`` (complete Parquet files holding ``spec``'s columns) the table's contents.

        Like ``replace`` but for data already written, for example one part of
        a partitioned write: one location switch, then the replaced version's
        files are removed when this process wrote them.
        """
        self.create(spec)
        _CREATED.add(self._with_storage(folder))
        old = self.location(spec.name)
        self.spark.sql(f"ALTER TABLE {self.qualified(spec.name)} SET LOCATION '{folder}'")
        self.spark.sql(f"REFRESH TABLE {self.qualified(spec.name)}")
        if stamp is not None:
            self.set_stamp(spec.name, stamp)
        self._remove_if_created(old)

    def append(self, spec: TableSpec, df: DataFrame, columns: list[str] | None = None) -> None:
        """Append ``df`` matched by position to ``columns`` and cast to the table types.

        ``columns`` names the target columns that ``df``'s columns fill, in
        order; target columns not named are null.  The append commits alone:
        a failed append adds no row.
        """
        self.create(spec)
        columns = columns or spec.columns
        if len(columns) != len(df.columns):
            raise ValueError(f"{len(df.columns)} values for {len(columns)} columns")
        unknown = set(columns) - set(spec.columns)
        if unknown:
            raise ValueError(f"unknown columns {sorted(unknown)} for {spec.name}")
        positional = df.toDF(*columns)
        filled = positional.select(
            *[
                (F.col(f.name) if f.name in columns else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in spec.schema.fields
            ]
        )
        guard_not_null(filled, spec).write.insertInto(self.qualified(spec.name))

    def _with_storage(self, path: str) -> str:
        """``path`` with its file system, so that equal folders have equal names."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()

    def _remove_if_created(self, location: str) -> None:
        """Delete a replaced version folder, but only one this process wrote."""
        location = self._with_storage(location)
        if location in _CREATED:
            delete_folder(self.spark, location)
            _CREATED.discard(location)
