"""Estimate the size of a cascade by sampling instead of running it in full."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold import scratch
from kinfold.functions.names import column
from kinfold.functions.rows import union_all
from kinfold.operators.integrity import count_rows
from kinfold.operators.joins import HotKeyCache
from kinfold.operators.paths import select_along_path
from kinfold.operators.selection import Selection, select_with_ancestors
from kinfold.plans.relations import Relation, Tables
from kinfold.plans.routes import Routes
from kinfold.plans.seeds import Seed
from kinfold.session import run_concurrently, create_small_dataframe


def approx_impact(
    tables: Tables,
    relations: Iterable[Relation],
    seed: Seed,
    standard_error: float = 0.02,
    random_seed: int = 0,
) -> DataFrame:
    """Return each table's exact row count (`n_total`) and estimated cascade row count (`est_selected`).

    When a seed matches many rows, its key sets are too large to broadcast and the cascade shuffles
    every table. Instead, this traces a random sample of each table back to the master table, which
    keeps the key sets small regardless of table size. If a sample has too few selected rows to meet
    the relative `standard_error`, the table is resampled at a higher rate, up to the full table.
    """
    routes = Routes.from_master(relations, seed.table)
    row_counts = count_rows(tables)
    min_hits = 1 / standard_error**2
    sample_rates = {
        t: min(1.0, 5 * min_hits / row_counts[t]) for t in routes.hops if row_counts[t]
    }
    estimates = dict.fromkeys(tables, 0)
    while sample_rates:
        with scratch.scope():
            hits = _count_selected_in_samples(
                tables,
                routes.leading_to(*sample_rates),
                seed,
                sample_rates,
                random_seed,
            )
        for table, rate in list(sample_rates.items()):
            if hits[table] >= min_hits * (1 - rate):
                estimates[table] = min(
                    round(hits[table] / sample_rates.pop(table)), row_counts[table]
                )
            else:
                sample_rates[table] = min(1.0, rate * 2 * min_hits / (hits[table] + 1))
    return create_small_dataframe(
        tables[seed.table].sparkSession,
        [(table, row_counts[table], estimates[table]) for table in tables],
        "table_name string, n_total bigint, est_selected bigint",
    )


def _count_selected_in_samples(
    tables: Tables,
    routes: Routes,
    seed: Seed,
    sample_rates: Mapping[str, float],
    random_seed: int,
) -> dict[str, int]:
    spark = tables[seed.table].sparkSession
    key_tables = {
        t: tables[t].select(*map(column, routes.link_columns(t))) for t in routes.hops
    }
    master_df = select_along_path(tables, [], seed).marked(seed.table, "_seed")
    key_tables[seed.table] = master_df.select(*key_tables[seed.table].columns, "_seed")

    def sample_table(table: str) -> DataFrame:
        return scratch.save(
            key_tables[table].sample(sample_rates[table], random_seed)
        ).rows

    samples = run_concurrently(spark, sample_table, sample_rates)
    flagged_tables = dict(key_tables)
    for table, sample in samples.items():
        parent_dfs = [key_tables[table]] if routes.leaving(table) else []
        flagged_tables[table] = union_all(
            [sample.withColumn("_drawn", F.lit(True)), *parent_dfs]
        )
    lineage = select_with_ancestors(
        flagged_tables, routes.relations, "_drawn", HotKeyCache(tables)
    )
    pruned_tables = {table: lineage.selected(table) for table in routes.hops}
    selection = Selection(
        pruned_tables, routes, [Seed(seed.table, F.col("_seed"))], lineage.hot_keys
    )
    return count_rows(
        {table: selection.selected(table, df) for table, df in samples.items()}
    )
