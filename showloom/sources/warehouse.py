"""Versioned Parquet tables and views in a Spark catalog namespace.

Spark's overwrite mode deletes a table's files before writing the new ones. To avoid this, readers always query
a view over parts, which are external tables named `<name>__<role>_<version>`. A job writes new parts to new
folders, then swaps them in atomically with one `ALTER VIEW`, regardless of their number, schema or layout. If the
job fails, the view returns either all the old rows or all the new ones, and a reader keeps the version it started
with. This library never deletes files; `superseded_folders` lists those that are no longer referenced.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable
from datetime import datetime, timezone
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from showloom.errors import CatalogError, MissingNamespaceError
from showloom.sources.folders import escape_glob, glob_paths
from showloom.sources.scratch import new_scratch_folder

# Part role used by single-part tables.
ROWS = "rows"

_VERSION_PATTERN = r"[0-9]{8}t[0-9]{6}_[0-9a-f]{12}"


class BucketSpec(NamedTuple):
    """A hash bucketing spec. Tables with the same spec can be joined and grouped on the column without a shuffle."""

    count: int
    column: str


class TablePart(NamedTuple):
    """A backing table of the view `owner`. `table` is its catalog name, quoted for use in SQL."""

    owner: str
    table: str


class Warehouse:
    """An existing catalog namespace. Fails fast if the namespace is missing, before a job does any work."""

    def __init__(self, spark: SparkSession, namespace: str) -> None:
        if not spark.catalog.databaseExists(namespace):
            raise MissingNamespaceError(f"The namespace {namespace!r} does not exist.")
        self.spark = spark
        self.namespace = namespace
        self.location = unquote(
            spark.catalog.getDatabase(namespace).locationUri
        ).rstrip("/")

    @classmethod
    def create(cls, spark: SparkSession, namespace: str, location: str) -> Warehouse:
        """Open the namespace, first creating it at `location` if it is missing."""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(namespace)} LOCATION {_quote_literal(location)}"
        )
        return cls(spark, namespace)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty namespace in scratch storage."""
        return cls.create(
            spark,
            f"showloom_{uuid.uuid4().hex}",
            new_scratch_folder(spark, "warehouse"),
        )

    def qualified(self, name: str) -> str:
        """Return the qualified name of a table or view, quoted for use in SQL."""
        return f"{_quote_identifier(self.namespace)}.{_quote_identifier(name)}"

    def exists(self, name: str) -> bool:
        """Return whether the table or view exists."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table or view. Replacing it later does not affect the result."""
        if not self.exists(name):
            raise CatalogError(
                f"The table {self.qualified(name)} does not exist; run the job that writes it first."
            )
        return self.spark.table(self.qualified(name))

    def replace(
        self,
        name: str,
        rows: DataFrame,
        *,
        verify: Callable[[DataFrame], object] | None = None,
        buckets: BucketSpec | None = None,
    ) -> DataFrame:
        """Create or replace a table and read it back.

        `verify` is called on the written data before it is published. If it raises, the existing table is unchanged.
        """
        return self.publish(
            self.write_part(name, ROWS, rows, verify=verify, buckets=buckets)
        )

    def publish(self, part: TablePart) -> DataFrame:
        """Point the owning view at this part alone and return its contents."""
        return self.create_view(part.owner, f"SELECT * FROM {part.table}")

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to a single-part table, creating it if it is missing."""
        if not (parts := self.parts(name)):
            self.replace(name, rows)
            return
        # A micro-batch runs in its own session, and sessions need a refresh to see each other's writes.
        table = parts[ROWS].table
        rows.sparkSession.catalog.refreshTable(table)
        rows.select(self.spark.table(table).columns).write.insertInto(table)
        self.spark.catalog.refreshTable(table)

    def create_batched(self, name: str, schema_ddl: str) -> None:
        """Create an empty table partitioned by `batch_id`, to be populated by `replace_batch`."""
        self.publish(self.batched_part(name, ROWS, schema_ddl))

    def replace_batch(
        self, target: str | TablePart, rows: DataFrame, batch_id: int
    ) -> DataFrame:
        """Overwrite one batch partition of a table or part with `rows` and read them back."""
        part = self.parts(target)[ROWS] if isinstance(target, str) else target
        folder = self._folder(part.owner, _new_version())
        partition_spec = f"PARTITION (batch_id = {batch_id:d})"
        rows.write.parquet(folder)
        self._change(
            f"ALTER TABLE {part.table} ADD IF NOT EXISTS {partition_spec} LOCATION {_quote_literal(folder)}"
        )
        self._change(
            f"ALTER TABLE {part.table} {partition_spec} SET LOCATION {_quote_literal(folder)}"
        )
        return self.spark.read.schema(rows.schema).parquet(folder)

    def create_view(self, name: str, query: str) -> DataFrame:
        """Create or redefine a view in a single catalog update and return its contents.

        Parts referenced only by the previous definition are then dropped from the catalog. Their files are kept.
        """
        previous_parts = self.parts(name)
        self._change(
            f"{'ALTER' if self.exists(name) else 'CREATE'} VIEW {self.qualified(name)} AS {query}"
        )
        for part in previous_parts.values():
            if part.table not in query:
                self._change(f"DROP TABLE {part.table}")
        return self.spark.table(self.qualified(name))

    def parts(self, name: str) -> dict[str, TablePart]:
        """The parts that a name shows now, by their role; none if it does not exist."""
        if not self.exists(name):
            return {}
        metadata = self._describe(self.qualified(name))
        if metadata["type"] != "VIEW":
            table_type = metadata["type"].lower()
            raise CatalogError(
                f"{self.qualified(name)} is someone's {table_type} table; rename or drop it first."
            )
        matches = re.finditer(
            rf"{re.escape(name)}__([a-z]+)_{_VERSION_PATTERN}", metadata["view_text"]
        )
        return {
            match[1]: TablePart(name, self.qualified(match[0])) for match in matches
        }

    def write_part(
        self,
        name: str,
        role: str,
        rows: DataFrame,
        *,
        verify: Callable[[DataFrame], object] | None = None,
        buckets: BucketSpec | None = None,
    ) -> TablePart:
        """Write a new part. It becomes visible to readers once published with `publish` or `create_view`."""
        part, folder = self._new_part(name, role)
        if buckets:
            # Spark supports bucketed writes only to catalog tables.
            rows.hint("rebalance", *buckets).write.bucketBy(*buckets).saveAsTable(
                part.table, "parquet", path=folder
            )
        else:
            rows.write.parquet(folder)
        if verify:
            verify(self.spark.read.parquet(folder))
        if not buckets:
            self._register(part, rows.schema.toDDL(), folder)
        return part

    def batched_part(self, name: str, role: str, schema_ddl: str) -> TablePart:
        """Create an empty part partitioned by `batch_id`, to be populated by `replace_batch`."""
        part, folder = self._new_part(name, role)
        self._register(part, schema_ddl, folder, "PARTITIONED BY (batch_id long)")
        return part

    def folders(self, part: TablePart) -> list[str]:
        """Return a part's storage location, or each partition's location if it is partitioned."""
        metadata = self._describe(part.table)
        if "partition_columns" not in metadata:
            return [metadata["location"]]
        partitions = self.spark.sql(f"SHOW PARTITIONS {part.table}").collect()
        return [
            self._describe(f"{part.table} PARTITION ({partition})")["location"]
            for (partition,) in partitions
        ]

    def superseded_folders(self) -> list[str]:
        """List version folders that no view references. They are safe to delete while no job or reader is running."""
        views = (
            self.spark.sql(f"SHOW VIEWS IN {_quote_identifier(self.namespace)}")
            .where("NOT isTemporary")
            .collect()
        )
        parts = (part for view in views for part in self.parts(view.viewName).values())
        active_versions = {
            folder.split("/")[-1] for part in parts for folder in self.folders(part)
        }
        version_folders = glob_paths(
            self.spark, f"{escape_glob(self.location)}/*/????????t??????_*"
        )
        return sorted(
            folder
            for folder in version_folders
            if folder.split("/")[-1] not in active_versions
        )

    def _new_part(self, name: str, role: str) -> tuple[TablePart, str]:
        version = _new_version()
        return TablePart(
            name, self.qualified(f"{name}__{role}_{version}")
        ), self._folder(name, version)

    def _folder(self, name: str, version: str) -> str:
        return f"{self.location}/{name}/{version}"

    def _describe(self, target: str) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {target} AS JSON").collect()[0][0]
        )

    def _register(
        self, part: TablePart, schema_ddl: str, folder: str, partition_clause: str = ""
    ) -> None:
        self._change(
            f"CREATE TABLE {part.table} ({schema_ddl}) USING parquet {partition_clause} LOCATION {_quote_literal(folder)}"
        )

    def _change(self, statement: str) -> None:
        self.spark.sql(statement)


def _new_version() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%dt%H%M%S}_{uuid.uuid4().hex[:12]}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
