"""Resolve a queue of valid requests in a single pass over the tables.

Requests are deduplicated by seed, and each seed's result is joined back to its requests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold import scratch
from kinfold.operators.attribution import Attribution
from kinfold.operators.joins import lookup
from kinfold.operators.keysets import LABEL
from kinfold.operators.requests import OPERATIONS, SEED_COLUMNS
from kinfold.operators.selection import LabelledSelection
from kinfold.plans.relations import Relation, Tables, resolve_column
from kinfold.plans.routes import Routes
from kinfold.plans.seeds import Seed

_ROUTE = "_route"


def attribute_requests(
    tables: Tables, relations: Sequence[Relation], requests: DataFrame, label: Column
) -> Attribution:
    """Attribute each row to the requests that reach it, identified by `label`.

    An optional `route` column restricts each request to the given route.
    """
    routes, seeds = _build_request_seeds(tables, relations, requests, label)
    restrict_routes = "route" in requests.columns or routes.circular()
    return Attribution(
        tables, routes, seeds, F.col(_ROUTE) if restrict_routes else None
    )


def select_with_min_claim(
    tables: Tables, relations: Sequence[Relation], requests: DataFrame, claim: Column
) -> LabelledSelection:
    """Select the rows that any request reaches, labelling each with its minimum `claim`."""
    routes, seeds = _build_request_seeds(tables, relations, requests, claim)
    if routes.circular():
        # A cycle can propagate a request to any master table but its own, so track claims separately.
        return Attribution(tables, routes, seeds, F.col(_ROUTE)).first_seeds()
    return LabelledSelection(tables, routes, seeds)


def count_rows_per_request(
    tables: Tables, relations: Sequence[Relation], requests: DataFrame
) -> DataFrame:
    """Count the selected rows (`n_rows`) per request and `table_name` reachable from its master table."""
    distinct_seeds, attribution = _resolve_distinct_seeds(tables, relations, requests)
    counts_df = distinct_seeds.rows.join(
        attribution.footprints(), "seed", "left"
    ).select(
        *SEED_COLUMNS,
        F.array(*(F.zeroifnull(table) for table in attribution.routes.hops)).alias(
            "counts"
        ),
    )
    reachable_counts = [
        F.when(
            F.col("master_table").isin(*attribution.routes.leading_to(table).hops),
            F.struct(
                F.lit(table).alias("table_name"),
                F.get("counts", position).alias("n_rows"),
            ),
        )
        for position, table in enumerate(attribution.routes.hops)
    ]
    return _join_to_requests(requests, counts_df).select(
        "requestid", "operation", F.inline(F.array_compact(F.array(*reachable_counts)))
    )


def request_overlap(
    tables: Tables, relations: Sequence[Relation], requests: DataFrame
) -> DataFrame:
    """Report each request's `n_rows` across all tables and its overlap with other requests.

    `n_exclusive` counts rows that no other request selects, and `n_contested` counts rows also
    selected by a request with the other operation. To avoid comparing requests pairwise, the archive
    and delete requests that reach each row are counted, and the results are aggregated per seed.
    """
    distinct_seeds, attribution = _resolve_distinct_seeds(tables, relations, requests)
    weights_df = (
        attribution.weights().groupBy(LABEL).agg(F.sum("n_rows").alias("n_rows"))
    )
    requests_per_seed = distinct_seeds.view(
        distinct_seeds.rows.select("seed", *OPERATIONS)
    )
    request_counts_df = attribution.sum_over_seeds(
        scratch.save(weights_df).rows, requests_per_seed
    )

    def row_count_if(condition: Column) -> Column:
        return F.when(condition, F.col("n_rows"))

    totals_df = attribution.sum_per_seed(
        request_counts_df,
        n_rows=F.col("n_rows"),
        n_exclusive=row_count_if(F.col("archive") + F.col("delete") == 1),
        to_archive=row_count_if(F.col("archive") > 0),
        to_delete=row_count_if(F.col("delete") > 0),
    )
    n_contested = F.when(F.col("operation") == "archive", F.col("to_delete"))
    return _join_to_requests(
        requests, distinct_seeds.rows.join(totals_df, "seed", "left")
    ).select(
        "requestid",
        "operation",
        F.zeroifnull("n_rows").alias("n_rows"),
        F.zeroifnull("n_exclusive").alias("n_exclusive"),
        F.zeroifnull(n_contested.otherwise(F.col("to_archive"))).alias("n_contested"),
    )


def _build_request_seeds(
    tables: Tables, relations: Sequence[Relation], requests: DataFrame, label: Column
) -> tuple[Routes, list[Seed]]:
    """Build a labelled seed for each requested master key column, and the routes from all seeds.

    Only table and column names are collected to the driver; values stay in the seeds' key tables.
    """
    master_columns = sorted(
        map(tuple, requests.select("master_table", "key_column").distinct().collect())
    )
    fallback_table = next(iter(tables))
    seeds = []
    for table, name in master_columns or [
        (fallback_table, tables[fallback_table].columns[0])
    ]:
        field = resolve_column(tables, table, name)
        allowed_relation_ids = [
            r.relation_id for r in Routes.from_master(relations, table).relations
        ]
        route = (
            F.col("route")
            if "route" in requests.columns
            else F.lit(allowed_relation_ids)
        )
        keys_df = requests.filter(
            (F.col("master_table") == table) & (F.col("key_column") == name)
        ).select(
            F.col("key_value").try_cast(field.dataType).alias(field.name),
            label.alias(LABEL),
            route.cast("array<bigint>").alias(_ROUTE),
        )
        seeds.append(Seed.among(tables, table, keys_df, field.name, label=F.col(LABEL)))
    return Routes.from_masters(relations, [seed.table for seed in seeds]), seeds


def _resolve_distinct_seeds(
    tables: Tables, relations: Sequence[Relation], requests: DataFrame
) -> tuple[scratch.MaterializedTable, Attribution]:
    """Return the distinct seeds and their attribution.

    Each seed is identified by its lowest request ID and has a request count per operation.
    """
    operation_counts = [
        F.count_if(F.col("operation") == name).alias(name) for name in OPERATIONS
    ]
    distinct_seeds = requests.groupBy(*SEED_COLUMNS).agg(
        F.min("requestid").alias("seed"), *operation_counts
    )
    distinct_seeds = scratch.save(distinct_seeds)
    return distinct_seeds, attribute_requests(
        tables, relations, distinct_seeds.rows, F.col("seed")
    )


def _join_to_requests(requests: DataFrame, seed_results_df: DataFrame) -> DataFrame:
    return lookup(requests, scratch.save(seed_results_df), SEED_COLUMNS)
