"""Exact profiling of relations, for validating a catalogue before using it in a run."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinfold.functions.keys import any_of
from kinfold.functions.names import column
from kinfold.functions.rows import union_all
from kinfold.operators.integrity import (
    count_relation_rows_by_key,
    union_relation_reports,
)
from kinfold.operators.keysets import KeySet
from kinfold.plans.relations import Relation, Tables, get_spark_session


def relation_profile(tables: Tables, relations: Iterable[Relation]) -> DataFrame:
    """Profile each relation: duplicate and childless parent keys, null foreign keys, orphans, join size."""
    n_parents = F.col("n_parents")
    n_children = F.col("n_children")
    metrics = {
        "n_parent_keys": F.count_if(n_parents > 0),
        "n_repeated_keys": F.count_if(n_parents > 1),
        "n_childless_keys": F.count_if(n_children == 0),
        "n_child_rows": F.sum(n_children),
        "n_null_children": F.count_if(n_parents.isNull()),
        "n_orphans": F.sum(F.when(n_parents == 0, n_children)),
        "max_children": F.max(F.when(n_parents > 0, n_children)),
        "n_pairs": F.sum(n_parents * n_children),
    }

    def build_report(relation: Relation) -> DataFrame:
        has_null_key = any_of(column(name).isNull() for name in relation.child_columns)
        null_key_df = (
            tables[relation.child]
            .filter(has_null_key)
            .select(F.lit(1).alias("n_children"))
        )
        return union_all(
            [count_relation_rows_by_key(tables, relation), null_key_df]
        ).agg(*(F.zeroifnull(metric).alias(name) for name, metric in metrics.items()))

    schema = ", ".join(f"{name} bigint" for name in metrics)
    return union_relation_reports(
        get_spark_session(tables), relations, build_report, schema
    )


def audit_declared_order(tables: Tables, relations: Sequence[Relation]) -> DataFrame:
    """Check that the declared ranks would process each child table before its parent.

    A table's rank is the maximum declared on its incoming relations (default 0), and higher ranks
    are processed first. For a relation that is not `safe`, `n_at_risk` counts the child rows that
    have a parent. This library derives its own execution order from the relations and ignores ranks.
    """

    def get_rank(table: str) -> int:
        declared_orders = [r.declared_order for r in relations if r.child == table]
        return max((order for order in declared_orders if order is not None), default=0)

    spark = get_spark_session(tables)

    def build_report(relation: Relation) -> DataFrame:
        is_safe = get_rank(relation.child) > get_rank(relation.parent)
        if is_safe:
            at_risk_df = spark.range(1, numPartitions=1).toDF("n_at_risk")
        else:
            key_counts_df = count_relation_rows_by_key(tables, relation).filter(
                F.col("n_parents") > 0
            )
            at_risk_df = key_counts_df.agg(
                F.zeroifnull(F.sum("n_children")).alias("n_at_risk")
            )
        return at_risk_df.select(
            F.lit(get_rank(relation.parent)).alias("parent_rank"),
            F.lit(get_rank(relation.child)).alias("child_rank"),
            F.lit(is_safe).alias("safe"),
            "n_at_risk",
        )

    schema = "parent_rank int, child_rank int, safe boolean, n_at_risk bigint"
    return union_relation_reports(spark, relations, build_report, schema)


def value_counts(
    tables: Tables, candidates: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Count rows per `candidate` and non-null `value`, scanning each table once.

    `candidates` maps each table to named column expressions, which must all have the same type.
    """
    names = [name for expressions in candidates.values() for name in expressions]
    # Identify candidates by index rather than by name until after the aggregation.
    values_df = union_all(
        tables[table].select(
            F.inline(
                F.array(
                    *(
                        _indexed_value(names.index(name), value)
                        for name, value in expressions.items()
                    )
                )
            )
        )
        for table, expressions in candidates.items()
        if expressions
    )
    counts_df = (
        values_df.filter(F.col("value").isNotNull()).groupBy("number", "value").count()
    )
    return counts_df.select(F.get(F.lit(names), "number"), "value", "count").toDF(
        "candidate", "value", "n_rows"
    )


def count_shared_values(counts_df: DataFrame) -> DataFrame:
    """Count the distinct values shared by each pair of `child` and `parent` candidates.

    `n_found` is how many of the child's `n_values` also occur in the parent. To avoid joining
    candidates to each other, values are first counted by the set of candidates that contain them.
    Only these aggregated rows, each with a list of names, are exploded into pairs.
    """
    candidate_sets_df = counts_df.groupBy("value").agg(
        F.sort_array(F.collect_list("candidate")).alias("holders")
    )
    pairs_df = (
        candidate_sets_df.groupBy("holders")
        .count()
        .withColumn("child", F.explode("holders"))
        .withColumn("parent", F.explode("holders"))
        .groupBy("child", "parent")
        .agg(F.sum("count").alias("n_found"))
    )
    n_values = F.max("n_found").over(Window.partitionBy("child"))
    return pairs_df.withColumn("n_values", n_values).filter(
        F.col("child") != F.col("parent")
    )


def discover_relations(
    tables: Tables,
    parents: Collection[str],
    key_type: str = "bigint",
    min_percent: int = 90,
) -> DataFrame:
    """Find likely foreign keys among the columns of type `key_type`.

    A column qualifies if at least `min_percent` of its distinct values occur in one of the `parents`.
    Columns are named as lower-case `table.column`, in `parents` and in the result.
    """
    return (
        count_shared_values(value_counts(tables, _columns_of_type(tables, key_type)))
        .filter(F.col("parent").isin(*parents))
        .filter(F.col("n_found") * 100 >= F.col("n_values") * min_percent)
        .select("parent", "child", "n_values", "n_found")
    )


def find_value_occurrences(tables: Tables, values_df: DataFrame) -> DataFrame:
    """Search for the values of the single-column `values_df` in every column of the same type.

    Columns outside the declared relations are included, so after an erasure this finds references
    that the catalogue missed. Returns the number of distinct values found (`n_values`) and of
    matching rows (`n_rows`) per `table_name` and `column_name`.
    """
    ((name, data_type),) = values_df.dtypes
    counts_df = value_counts(tables, _columns_of_type(tables, data_type))
    name_parts = F.split("candidate", r"\.", 2)
    return (
        counts_df.join(
            KeySet.of(values_df, [name]).rows.toDF("value"), "value", "left_semi"
        )
        .groupBy(name_parts[0].alias("table_name"), name_parts[1].alias("column_name"))
        .agg(F.count("*").alias("n_values"), F.sum("n_rows").alias("n_rows"))
    )


def _columns_of_type(tables: Tables, target_type: str) -> dict[str, dict[str, Column]]:
    return {
        table: {
            f"{table}.{name.lower()}": column(name)
            for name, data_type in df.dtypes
            if data_type == target_type
        }
        for table, df in tables.items()
    }


def _indexed_value(index: int, value: Column) -> Column:
    return F.struct(F.lit(index).alias("number"), value.alias("value"))
