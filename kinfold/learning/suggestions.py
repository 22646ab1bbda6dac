"""Foreign key discovery: suggest catalogue rows using a model trained on the declared relations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold import scratch
from kinfold.functions.keys import all_of, parse_digits
from kinfold.functions.names import column
from kinfold.learning.logistic import fit_logistic, predict_probability
from kinfold.operators.profiling import count_shared_values, value_counts
from kinfold.plans.relations import Relation, Tables

INTEGER_TYPES = ("bigint", "int", "smallint")
# Each feature is in [0, 1]; higher values make a foreign key relationship more likely.
FEATURES = (
    "containment",
    "coverage",
    "spread",
    "parent_uniqueness",
    "direction",
    "name_likeness",
    "evidence",
)


def suggest_relations(
    tables: Tables, declared: Iterable[Relation], min_score: float = 0.5
) -> DataFrame:
    """Return catalogue rows for undeclared column pairs that resemble the `declared` relations.

    Candidate keys are integer columns, string columns, and pairs of integer columns whose names occur
    together in multiple tables. Strings are trimmed, and numeric strings are compared as numbers. A
    logistic regression is trained to separate declared pairs from other pairs with overlapping values,
    and the best parent is selected for each child. Column names are returned as arrays, which
    `load_relations` accepts; `score` and the `FEATURES` are included for manual review.
    """
    declared_pairs = [
        f"{_candidate_name(r.parent, r.parent_columns)}>{_candidate_name(r.child, r.child_columns)}"
        for r in declared
    ]
    is_declared = F.concat_ws(">", "parent", "child").isin(declared_pairs)
    is_reversed = F.concat_ws(">", "child", "parent").isin(declared_pairs)
    pairs = scratch.save(
        _pair_features(tables).withColumn("label", is_declared.cast("double")),
        n_declared=F.count_if(is_declared),
    )
    best_match = F.max(F.struct("label", "score", "parent", *FEATURES)).alias("best")
    matches_df = (
        _score_pairs(pairs)
        .filter(~is_reversed)
        .groupBy("child")
        .agg(best_match)
        .select("child", "best.*")
    )
    parent_parts, child_parts = (
        F.split(side, r"\.", 2) for side in ("parent", "child")
    )
    return matches_df.filter(
        (F.col("label") == 0) & (F.col("score") >= min_score)
    ).select(
        parent_parts[0].alias("tablename"),
        F.split(parent_parts[1], ",").alias("columnname"),
        child_parts[0].alias("referredtablename"),
        F.split(child_parts[1], ",").alias("referredcolumnname"),
        *(F.round(name, 4).alias(name) for name in ("score", *FEATURES)),
    )


def _candidate_name(table: str, columns: Sequence[str]) -> str:
    return f"{table}.{','.join(sorted(columns))}".lower()


def _build_candidate_keys(tables: Tables) -> dict[str, dict[str, Column]]:
    """Build a BIGINT expression per candidate key. Numbers are used as is; other values are hashed."""
    integer_columns = {
        table: sorted(
            name.lower() for name, dtype in df.dtypes if dtype in INTEGER_TYPES
        )
        for table, df in tables.items()
    }

    def hash_if_not_null(*values: Column) -> Column:
        return F.when(
            all_of(value.isNotNull() for value in values), F.xxhash64(*values)
        )

    candidates: dict[str, dict[str, Column]] = {}
    for table, df in tables.items():
        integer_exprs = {
            name: column(name).cast("bigint") for name in integer_columns[table]
        }
        key_exprs = {
            _candidate_name(table, [name]): expr for name, expr in integer_exprs.items()
        }
        for pair in combinations(integer_exprs, 2):
            if sum(set(pair) <= set(names) for names in integer_columns.values()) > 1:
                key_exprs[_candidate_name(table, pair)] = hash_if_not_null(
                    *(integer_exprs[name] for name in pair)
                )
        for name in (name for name, dtype in df.dtypes if dtype == "string"):
            trimmed = F.nullif(F.trim(column(name)), F.lit(""))
            key_exprs[_candidate_name(table, [name])] = F.coalesce(
                parse_digits(trimmed), hash_if_not_null(trimmed)
            )
        candidates[table] = key_exprs
    return candidates


def _pair_features(tables: Tables) -> DataFrame:
    counts_df = scratch.save(value_counts(tables, _build_candidate_keys(tables))).rows
    quartiles = F.percentile_approx(
        F.col("value").cast("double"), [0.25, 0.5, 0.75], 100
    )
    profiles_df = counts_df.groupBy("candidate").agg(
        F.count("*").alias("values"),
        (F.count("*") / F.sum("n_rows")).alias("uniqueness"),
        quartiles.alias("quartiles"),
    )
    profiles_df = scratch.save(profiles_df).rows
    pairs_df = count_shared_values(counts_df)
    for side in ("parent", "child"):
        pairs_df = pairs_df.join(
            profiles_df.toDF(
                side, *(f"{side}_{name}" for name in profiles_df.columns[1:])
            ),
            side,
        )
    parent_name, child_name = (
        F.substring_index(side, ".", -1) for side in ("parent", "child")
    )
    max_name_length = F.greatest(F.length(parent_name), F.length(child_name))
    features = {
        "containment": F.col("n_found") / F.col("child_values"),
        "coverage": F.col("n_found") / F.col("parent_values"),
        "spread": _quartile_similarity(
            F.col("parent_quartiles"), F.col("child_quartiles")
        ),
        "direction": (F.col("parent_values") >= F.col("child_values")).cast("double"),
        "name_likeness": 1 - F.levenshtein(parent_name, child_name) / max_name_length,
        "evidence": 1 - 1 / F.sqrt("n_found"),
    }
    return pairs_df.withColumns(features).select("parent", "child", *FEATURES)


def _quartile_similarity(parent: Column, child: Column) -> Column:
    """Return the similarity between the parent and child quartiles.

    A real foreign key spans its parent's full range; unrelated ID sequences overlap only at the low end.
    """
    distance = sum(F.abs(parent[i] - child[i]) for i in range(3)) / 3
    return F.greatest(1 - F.try_divide(distance, parent[2] - parent[0]), F.lit(0.0))


def _score_pairs(pairs: scratch.MaterializedTable) -> DataFrame:
    """Fit and apply the model. Class weights are balanced because most true pairs may be undeclared."""
    n_declared = pairs.measures["n_declared"]
    # An all-zeros negative and an all-ones positive stabilize the fit when few relations are declared.
    prior_df = pairs.rows.sparkSession.range(2, numPartitions=1).select(
        *(F.col("id").cast("double").alias(name) for name in ("label", *FEATURES))
    )
    class_size = (
        F.when(F.col("label") == 1, n_declared).otherwise(pairs.n_rows - n_declared) + 1
    )
    training_df = (
        pairs.rows.select(*prior_df.columns)
        .union(prior_df)
        .withColumn("weight", 1 / class_size)
    )
    model = fit_logistic(
        training_df,
        FEATURES,
        weightCol="weight",
        regParam=0.05,
        maxIter=25,
        tol=1e-4,
        lowerBoundsOnCoefficients=Matrices.dense(
            1, len(FEATURES), [0.0] * len(FEATURES)
        ),
    )
    return pairs.rows.withColumn("score", predict_probability(model))
