"""Integrity checks that replace the constraints and transactions of a relational database."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.functions.rows import to_comparable_rows, row_hash, union_all
from kinfold.operators.keysets import KeySet, key_names, select_non_null_keys
from kinfold.plans.relations import (
    Relation,
    Tables,
    group_ids_by_link,
    get_spark_session,
)
from kinfold.session import run_concurrently, create_small_dataframe

_ORPHAN_REPORT_SCHEMA = "missing_value bigint, child_table string, n_rows bigint"


def union_relation_reports(
    spark: SparkSession,
    relations: Iterable[Relation],
    build_report: Callable[[Relation], DataFrame],
    empty_schema: str,
) -> DataFrame:
    """Build a report for each relation, tag it with its `relation_id` and union the results.

    Duplicate relations are computed once. A column whose type differs between relations, such as
    a key value, is cast to string.
    """
    reports = [
        build_report(relation).select(
            F.explode(F.lit(ids).cast("array<bigint>")).alias("relation_id"), "*"
        )
        for relation, ids in group_ids_by_link(relations).items()
    ]
    if not reports:
        return create_small_dataframe(spark, [], f"relation_id bigint, {empty_schema}")
    mixed_type_columns = {
        name for df in reports for name, _ in set(df.dtypes) - set(reports[0].dtypes)
    }
    return union_all(
        df.withColumns({c: F.col(c).cast("string") for c in mixed_type_columns})
        for df in reports
    )


def key_value(columns: Sequence[str]) -> Column:
    """Return the key aliased by `key_names` as one column, using a JSON array for composite keys."""
    keys = [F.col(name) for name in key_names(columns)]
    return (
        keys[0]
        if len(keys) == 1
        else F.to_json(F.array(*(k.cast("string") for k in keys)))
    )


def count_rows(tables: Tables) -> dict[str, int]:
    """Count the rows of each table in a single Spark job."""
    if not tables:
        return {}
    names_df = union_all(
        df.select(F.lit(name).alias("name")) for name, df in tables.items()
    )
    return dict.fromkeys(tables, 0) | dict(names_df.groupBy("name").count().collect())


def count_by_key(**sides: tuple[DataFrame, Sequence[str]]) -> DataFrame:
    """Count rows per non-null key found on any side, with a count column named after each side.

    Uses a single aggregation instead of a join, so hot keys are pre-aggregated before the shuffle.
    """
    unioned_df = union_all(
        select_non_null_keys(df, columns, F.lit(position).alias("_side"))
        for position, (df, columns) in enumerate(sides.values())
    )
    counts = [
        F.count_if(F.col("_side") == i).alias(side) for i, side in enumerate(sides)
    ]
    return unioned_df.groupBy(*unioned_df.columns[:-1]).agg(*counts)


def count_relation_rows_by_key(tables: Tables, relation: Relation) -> DataFrame:
    """Return the `n_parents` and `n_children` row counts for each join key of a relation."""
    return count_by_key(
        n_parents=(tables[relation.parent], relation.parent_columns),
        n_children=(tables[relation.child], relation.child_columns),
    )


def find_missing_parent_keys(tables: Tables, relation: Relation) -> DataFrame:
    """Return the foreign keys with no matching parent row, using the child's column names."""
    missing_df = count_relation_rows_by_key(tables, relation).filter(
        F.col("n_parents") == 0
    )
    return missing_df.select(*key_names(relation.child_columns)).toDF(
        *relation.child_columns
    )


def orphan_rows(tables: Tables, relation: Relation) -> DataFrame:
    """Return the child rows whose foreign key is non-null and has no matching parent row."""
    missing_keys = KeySet.of(
        find_missing_parent_keys(tables, relation), relation.child_columns
    )
    return missing_keys.members(tables[relation.child], relation.child_columns)


def orphan_report(tables: Tables, relations: Iterable[Relation]) -> DataFrame:
    """Count the orphan rows in `child_table` per relation and `missing_value`."""

    def build_report(relation: Relation) -> DataFrame:
        return _summarize_orphans(
            count_relation_rows_by_key(tables, relation), relation
        )

    return union_relation_reports(
        get_spark_session(tables), relations, build_report, _ORPHAN_REPORT_SCHEMA
    )


def newly_orphaned_report(
    removed: Tables, retained: Tables, relations: Iterable[Relation]
) -> DataFrame:
    """Return the `orphan_report` for the retained tables, limited to the keys of removed parents."""
    spark = get_spark_session(retained)
    relations = [r for r in relations if r.parent in removed]
    parent_keys = sorted({r.parent_key for r in relations})
    removed_keys = run_concurrently(
        spark, lambda key: KeySet.of(removed[key.table], key.columns), parent_keys
    )

    def build_report(relation: Relation) -> DataFrame:
        keys = removed_keys[relation.parent_key]
        key_counts_df = count_by_key(
            n_parents=(
                keys.members(retained[relation.parent], relation.parent_columns),
                relation.parent_columns,
            ),
            n_children=(
                keys.members(retained[relation.child], relation.child_columns),
                relation.child_columns,
            ),
        )
        return _summarize_orphans(key_counts_df, relation)

    return union_relation_reports(spark, relations, build_report, _ORPHAN_REPORT_SCHEMA)


def _summarize_orphans(key_counts_df: DataFrame, relation: Relation) -> DataFrame:
    return key_counts_df.filter(F.col("n_parents") == 0).select(
        key_value(relation.child_columns).alias("missing_value"),
        F.lit(relation.child).alias("child_table"),
        F.col("n_children").alias("n_rows"),
    )


def reconcile(before: DataFrame, archived: DataFrame, retained: DataFrame) -> DataFrame:
    """Compare `before` with `archived` plus `retained` exactly, as multisets of whole rows.

    Returns one row: the three row counts, `n_missing` (lost or modified rows) and `n_extra`
    (duplicated or unexpected rows). The comparison is null-safe and ignores map entry order.
    """
    sides = {"n_before": before, "n_archived": archived, "n_retained": retained}
    unioned_df = union_all(
        to_comparable_rows(df, before.schema)
        .toDF(*key_names(before.columns))
        .withColumn("_side", F.lit(position))
        for position, df in enumerate(sides.values())
    )
    row_counts_df = unioned_df.groupBy(*key_names(before.columns)).agg(
        *(
            F.count_if(F.col("_side") == position).alias(side)
            for position, side in enumerate(sides)
        )
    )
    count_diff = F.col("n_archived") + F.col("n_retained") - F.col("n_before")
    totals = {
        **{side: F.col(side) for side in sides},
        "n_missing": F.greatest(-count_diff, F.lit(0)),
        "n_extra": F.greatest(count_diff, F.lit(0)),
    }
    return row_counts_df.agg(
        *(F.zeroifnull(F.sum(expr)).alias(name) for name, expr in totals.items())
    )


def compute_fingerprints(tables: Tables) -> dict[str, tuple[int, int]]:
    """Compute each table's row count and checksum in a single Spark job.

    Comparing fingerprints is cheaper than `reconcile`: it scans the rows but shuffles only hash sums.
    """
    hashed_df = union_all(
        df.select(
            F.lit(name).alias("table"),
            row_hash(df.schema).cast("decimal(20,0)").alias("hash"),
        )
        for name, df in tables.items()
    )
    totals = hashed_df.groupBy("table").agg(F.count("*"), F.sum("hash")).collect()
    return dict.fromkeys(tables, (0, 0)) | {
        table: (n_rows, checksum) for table, n_rows, checksum in totals
    }
