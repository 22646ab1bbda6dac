"""Split a stored table into selected and retained rows in a single pass."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from kinfold import files, scratch
from kinfold.functions.keys import hash_bucket, null_as_false, isin_integers
from kinfold.functions.rows import checksum, conform_to_schema
from kinfold.operators.joins import lookup
from kinfold.operators.keysets import LABEL
from kinfold.operators.selection import Selection
from kinfold.session import RECOMMENDED_SETTINGS
from kinfold.sources.base import Layout
from kinfold.sources.store import FILE_COLUMN, Part, TableStore

SELECTED = "_selected"
N_FILE_BUCKETS = 1 << 16
MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


class StagedSplit(NamedTuple):
    """The result of staging a split: the `retained` part, the `moving` rows, and the observed metrics.

    `checksum`, if requested, covers both the retained and the moving rows.
    """

    retained: Part
    moving: DataFrame
    n_moving: int
    n_deleted: int
    checksum: int | None


@dataclass(frozen=True, eq=False)
class TableSplit:
    """A table's rows, `marked` with a `SELECTED` column and, for a labelled selection, a `LABEL` column.

    If `replaced_files` is set, `marked` contains only the rows in those files, and the table's other
    files are unchanged. Selected rows are archived unless `deletes` is true for them. The remaining
    fields control how archived rows are written: with `extra_columns` added, to the table `archive_name`
    or to a per-row `destination`, which is a struct of `schema` and `table`.
    """

    marked: DataFrame
    replaced_files: DataFrame | None = None
    deletes: Column | bool = False
    extra_columns: tuple[Column, ...] = ()
    archive_name: str | None = None
    destination: Column | None = None
    layout: Layout = Layout()
    filed_under: str | None = None

    @property
    def archives(self) -> bool:
        return self.deletes is not True

    @property
    def selected(self) -> DataFrame:
        return self.marked.filter(SELECTED).drop(SELECTED, LABEL)

    def stage(
        self, store: TableStore, table: str, with_checksum: bool = False
    ) -> StagedSplit:
        """Write retained rows to the table's next directory and moving rows to a scratch directory beside it.

        The moving rows are available until the enclosing `scratch.scope` exits. Deleted rows are not written.
        Sets `MAX_WRITERS_CONF` on the session to the recommended value unless already configured. Without it,
        each task would sort, and possibly spill, all its rows just to separate the two output partitions.
        """
        if store.spark.conf.get(MAX_WRITERS_CONF, None) is None:
            store.spark.conf.set(
                MAX_WRITERS_CONF, RECOMMENDED_SETTINGS[MAX_WRITERS_CONF]
            )
        schema = store[table].schema
        is_deleted = F.col(SELECTED) & null_as_false(F.lit(self.deletes))
        observation = Observation()
        observed_df = self.marked.observe(
            observation,
            F.count_if(~F.col(SELECTED)).alias("n_retained"),
            F.count_if(F.col(SELECTED) & ~is_deleted).alias("n_moving"),
            F.count_if(is_deleted).alias("n_deleted"),
            (checksum(schema, ~is_deleted) if with_checksum else F.lit(None)).alias(
                "checksum"
            ),
        )
        part = (
            store.next_part(table).alone()
            if self.replaced_files is None
            else store.next_part(table)
        )
        staging_dir = scratch.new_folder(
            store.spark, "split", parent=f"{store.root}/{table}"
        )
        part.layout.write(
            observed_df.filter(~is_deleted), staging_dir.path, first_by=[SELECTED]
        )
        metrics = observation.get

        retained_dir = store.new_folder(table)
        if metrics["n_retained"]:
            staging_dir.hand_over(f"{SELECTED}=false", retained_dir)
        part = store.seal(
            retained_dir,
            replace(part, n_rows=metrics.pop("n_retained")),
            self.replaced_files,
        )
        moving_schema = self.marked.drop(SELECTED).schema
        if metrics["n_moving"]:
            moving_df = store.spark.read.schema(moving_schema).parquet(
                f"{staging_dir.path}/{SELECTED}=true"
            )
        else:
            moving_df = store.spark.range(0).drop("id")
        return StagedSplit(part, conform_to_schema(moving_df, moving_schema), **metrics)


def split_table(
    store: TableStore,
    selection: Selection,
    table: str,
    changed_files_only: bool,
    storage_name: str | None = None,
) -> TableSplit:
    """Flag the selected rows of a table. Pass `storage_name` if it has a different name in the store.

    With `changed_files_only`, a scan of the key columns first finds the files containing selected
    rows. Only those files are fully read and rewritten, regardless of how many there are.
    """
    name = storage_name or table

    def mark_selected(df: DataFrame) -> DataFrame:
        """Flag selected rows. Columns missing from an older copy are treated as null and not written back."""
        existing_columns = {column_name.lower() for column_name in df.columns}
        missing = [
            field
            for field in selection.tables[table].schema
            if field.name.lower() not in existing_columns
        ]
        if missing:
            df = df.withColumns(
                {field.name: F.lit(None).cast(field.dataType) for field in missing}
            )
        return selection.marked(table, SELECTED, df, LABEL).drop(
            *(field.name for field in missing)
        )

    if not (changed_files_only and store.has_several_files(name)):
        return TableSplit(mark_selected(store[name]))
    df = store.read(name, with_file=True)
    affected_files, affected_df = find_affected_files(
        df, mark_selected(df).filter(SELECTED)
    )
    if affected_files.n_rows == files.count_input_files(store[name]):
        return TableSplit(mark_selected(store[name]))
    return TableSplit(mark_selected(affected_df), affected_files.rows)


def find_affected_files(
    df: DataFrame, selected_df: DataFrame
) -> tuple[scratch.MaterializedTable, DataFrame]:
    """Return the files containing selected rows, and all rows of `df` in them. Both inputs need `FILE_COLUMN`."""
    bucket = hash_bucket(F.col(FILE_COLUMN), N_FILE_BUCKETS)
    affected = scratch.save(
        selected_df.select(FILE_COLUMN).distinct(), buckets=F.collect_set(bucket)
    )
    # Spark uses the path filter to prune files before opening them; the semi join then removes false positives.
    candidates_df = df.withColumn("_bucket", bucket).filter(
        isin_integers("_bucket", affected.measures["buckets"])
    )
    return affected, lookup(
        candidates_df, affected, [FILE_COLUMN], "left_semi", hot_keys=list
    ).drop(FILE_COLUMN, "_bucket")


def stage_retained_rows(
    store: TableStore,
    selection: Selection,
    table: str,
    changed_files_only: bool,
    storage_name: str | None = None,
) -> StagedSplit:
    """Stage a stored table without its selected rows."""
    with scratch.scope():
        split = split_table(store, selection, table, changed_files_only, storage_name)
        return replace(split, deletes=True).stage(store, storage_name or table)
