"""Expose a store's tables as views in the session catalog, for dashboards and other SQL clients.

A second database, ``<name>_files``, registers each table's parts as partitions and exposes one version's manifest as
the ``published`` view. Each table's view filters to the parts in that manifest, so one statement switches all views,
in every session and without a refresh. The tables are external, so dropping a partition deletes no files.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavegrade.operators.gates import row_counts
from wavegrade.sources import files
from wavegrade.sources.table import Table


class CatalogViews:
    """Manage a store's views in ``database``. The database ``location`` identifies the owning store."""

    def __init__(self, spark: SparkSession, database: str, location: str) -> None:
        if not database.isidentifier():
            raise ValueError(f"{database!r} is not a usable database name")
        self._spark = spark
        self._database = database
        self._files = f"{database}_files"
        self._published = f"{self._files}.published"
        self._folder = location

    def create(self, tables: Sequence[Table], manifest_path: str) -> None:
        """Create any missing databases, tables and views, and publish the version at ``manifest_path``."""
        sql, location = self._spark.sql, self._folder
        for database in (self._database, self._files):
            sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_sql_string(location)}"
            )
        if not self._is_own():
            raise ValueError(f"the database {self._database} shows another store")
        for table in tables:
            files.make_dirs(self._spark, f"{location}/{table.name}")
            sql(
                f"CREATE TABLE IF NOT EXISTS {self._files}.{table.name} ({table.schema.toDDL()}, part STRING)"
                f" USING parquet PARTITIONED BY (part) LOCATION {_quote_sql_string(f'{location}/{table.name}')}"
            )
        sql(
            f"CREATE VIEW IF NOT EXISTS {self._published} AS {_build_manifest_parts_sql(manifest_path)}"
        )
        self.show(tables, manifest_path)
        for table in tables:
            sql(
                f"CREATE VIEW IF NOT EXISTS {self._database}.{table.name} AS"
                f" SELECT {', '.join(table.schema.names)} FROM {self._files}.{table.name}"
                f" WHERE array_contains((SELECT try_element_at(parts, '{table.name}') FROM {self._published}), part)"
            )

    def exist(self) -> bool:
        return self._spark.catalog.tableExists(self._published) and self._is_own()

    def show(self, tables: Sequence[Table], manifest_path: str) -> None:
        """Publish the version at ``manifest_path``. A failure before the last statement keeps the previous version."""
        for table in tables:
            new_parts = set(table.parts()) - self._partitions(table)
            if clauses := [
                f"{_format_partition_spec(part)} LOCATION {_quote_sql_string(f'{table.location}/{part}')}"
                for part in new_parts
            ]:
                self._spark.sql(
                    f"ALTER TABLE {self._files}.{table.name} ADD IF NOT EXISTS {' '.join(clauses)}"
                )
        self._spark.sql(
            f"ALTER VIEW {self._published} AS {_build_manifest_parts_sql(manifest_path)}"
        )

    def forget(self, table: Table, retained_parts: Iterable[str]) -> None:
        """Drop all partitions except ``retained_parts``.

        Calling this right after a version switch could cause a query that is still being planned to return no rows.
        """
        if stale_parts := self._partitions(table).difference(retained_parts):
            partition_specs = ", ".join(map(_format_partition_spec, stale_parts))
            self._spark.sql(
                f"ALTER TABLE {self._files}.{table.name} DROP IF EXISTS {partition_specs}"
            )

    def _is_own(self) -> bool:
        location = unquote(self._spark.catalog.getDatabase(self._files).locationUri)
        return files.qualify_path(self._spark, location) == self._folder

    def _partitions(self, table: Table) -> set[str]:
        partition_rows = self._spark.sql(
            f"SHOW PARTITIONS {self._files}.{table.name}"
        ).collect()
        return {unquote(name.removeprefix("part=")) for (name,) in partition_rows}

    def listing(self) -> DataFrame:
        """Describe the catalog with one row per table and column, including the table's row count."""
        metadata_dfs = []
        for entry in (
            self._spark.sql(f"SHOW TABLES IN {self._database}")
            .filter("NOT isTemporary")
            .collect()
        ):
            qualified_name = f"{self._database}.{entry.tableName}"
            column_structs = [
                F.struct(
                    F.lit(ordinal).alias("ordinal"),
                    F.lit(column.name).alias("column_name"),
                    F.lit(column.dataType).alias("data_type"),
                )
                for ordinal, column in enumerate(
                    self._spark.catalog.listColumns(qualified_name), start=1
                )
            ]
            counts_df = row_counts({entry.tableName: self._spark.table(qualified_name)})
            metadata_dfs.append(
                counts_df.select(
                    "table_name",
                    F.inline(F.array(*column_structs)),
                    F.col("row_count").alias("table_rows"),
                )
            )
        return reduce(DataFrame.unionByName, metadata_dfs)


def _build_manifest_parts_sql(manifest_path: str) -> str:
    return f"SELECT from_json(value, 'parts MAP<STRING, ARRAY<STRING>>').parts AS parts FROM text.`{manifest_path}`"


def _format_partition_spec(part: str) -> str:
    return f"PARTITION (part = {_quote_sql_string(part)})"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
