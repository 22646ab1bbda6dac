"""Archive between schemas in the session catalog, so that tables can be queried by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from kinfold import files
from kinfold.errors import InvalidCall
from kinfold.functions.names import quote_identifier, quote_literal
from kinfold.jobs.cascade import archive_schema
from kinfold.jobs.run import TableOutcome
from kinfold.plans.relations import Catalogue
from kinfold.sources.archive import RUN_COLUMN, Archive
from kinfold.sources.base import FolderSource, SchemaSource
from kinfold.sources.store import TableStore
from kinfold.sources.warehouse import Warehouse


def archive_between_schemas(
    source: SchemaSource,
    catalogue: Catalogue,
    operation: str | None,
    master_table: str,
    key_column: str,
    key_value: object,
    target_schema: str,
    *,
    run_id: int,
    root: str,
    paths: str = "all",
    prefix: str = "",
) -> dict[str, TableOutcome]:
    """Run `archive_schema` on a catalog schema, writing new files under `root`.

    A partition for the run is added to each archive table in `target_schema`, creating the schema and
    tables if needed. Only then is each changed source table swapped for a table of its retained
    rows. The original is kept as `<table>_before_run_<id>` until its owner drops it.
    """
    _check_archive_tables(
        source.spark, target_schema, [prefix.lower() + table for table in source]
    )
    run_path = files.qualify_path(source.spark, f"{root}/run_{run_id}")
    warehouse = Warehouse(_PreSwapSchema(source, run_id), run_path)
    archive_args = operation, master_table, key_column, key_value, target_schema
    outcomes = archive_schema(
        warehouse, catalogue, *archive_args, run_id=run_id, paths=paths, prefix=prefix
    )
    for outcome in outcomes.values():
        if outcome.archive_name:
            archive = warehouse.archive(target_schema)
            _add_run_partition(
                archive, outcome.archive_name, run_id, target_schema, root
            )
    for table, outcome in outcomes.items():
        if outcome.n_archived or outcome.n_deleted:
            _swap_table(warehouse.live, source.schema, table, run_id)
    return outcomes


def register_folder(folder: FolderSource, schema: str, location: str) -> None:
    """Register a folder's Parquet tables as external tables in a schema, without copying data."""
    _create_schema(folder.spark, schema, location)
    for name, df in folder.items():
        _create_table(
            folder.spark,
            quote_identifier(schema, name),
            df.schema,
            (),
            folder.location(name),
        )


class _PreSwapSchema(SchemaSource):
    """A view of a schema as it was before the run, even if an earlier attempt already swapped some tables."""

    def __init__(self, source: SchemaSource, run_id: int):
        super().__init__(source.spark, source.schema)
        backup_suffix = _backup_name("", run_id)
        swapped_tables = {
            name.removesuffix(backup_suffix)
            for name in self
            if name.endswith(backup_suffix)
        }
        for name in list(self):
            if name.endswith((backup_suffix, _replacement_name("", run_id))):
                del self.stored_names[name]
        self.stored_names |= {name: name + backup_suffix for name in swapped_tables}


def _backup_name(table: str, run_id: int) -> str:
    return f"{table}_before_run_{run_id}"


def _replacement_name(table: str, run_id: int) -> str:
    return f"{table}_after_run_{run_id}"


def _check_archive_tables(
    spark: SparkSession, schema: str, table_names: Sequence[str]
) -> None:
    if spark.catalog.databaseExists(quote_identifier(schema)):
        existing_tables = SchemaSource(spark, schema)
        for name in existing_tables.keys() & table_names:
            if existing_tables.layout(name).partition_by != (RUN_COLUMN,):
                raise InvalidCall(
                    f"{schema}.{name} must be partitioned by {RUN_COLUMN} alone"
                )


def _add_run_partition(
    archive: Archive, name: str, run_id: int, schema: str, root: str
) -> None:
    spark = archive.spark
    table = quote_identifier(schema, name)
    schema_path = files.qualify_path(spark, f"{root}/{schema.lower()}.db")
    _create_schema(spark, schema, schema_path)
    _create_table(
        spark,
        table,
        archive[name].schema,
        [archive.run_column],
        f"{schema_path}/{name}",
    )
    existing_columns = {column.lower() for column in spark.table(table).columns}
    if new_fields := [
        field
        for field in archive[name].schema
        if field.name.lower() not in existing_columns
    ]:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({StructType(new_fields).toDDL()})")
    spark.sql(
        f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({archive.run_column} = {run_id:d}) "
        f"LOCATION {quote_literal(archive.path(name, archive.part_of(name, run_id)))}"
    )


def _swap_table(live: TableStore, schema: str, table: str, run_id: int) -> None:
    """Swap in the replacement table with two renames. Safe to retry before, between or after them."""
    spark, (part,) = live.spark, live.parts(table)
    current, backup, replacement = (
        quote_identifier(schema, name)
        for name in (
            table,
            _backup_name(table, run_id),
            _replacement_name(table, run_id),
        )
    )
    if not spark.catalog.tableExists(backup):
        partition_by = part.layout.partition_by
        _create_table(
            spark, replacement, live[table].schema, partition_by, live.path(table, part)
        )
        if partition_by:
            spark.catalog.recoverPartitions(replacement)
        spark.sql(f"ALTER TABLE {current} RENAME TO {backup}")
        if partition_by:
            # Renaming a managed table moves its directory, but not every catalog updates the partition locations.
            spark.sql(f"REPAIR TABLE {backup} SYNC PARTITIONS")
    if spark.catalog.tableExists(replacement):
        spark.sql(f"ALTER TABLE {replacement} RENAME TO {current}")


def _create_schema(spark: SparkSession, schema: str, path: str) -> None:
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(schema)} LOCATION {quote_literal(path)}"
    )


def _create_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    partition_by: Sequence[str],
    path: str,
) -> None:
    columns_ddl = schema.toNullable().toDDL()
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quote_identifier, partition_by))})"
        if partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl}) USING parquet {partition_clause} "
        f"LOCATION {quote_literal(path)}"
    )
