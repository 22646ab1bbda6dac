"""Run multiple cascades together while tracking which seeds reach each row."""

from __future__ import annotations

from collections.abc import Iterable
from copy import copy

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinfold import scratch
from kinfold.errors import InvalidCall
from kinfold.functions.keys import null_as_false
from kinfold.functions.rows import union_all
from kinfold.operators.joins import lookup
from kinfold.operators.keysets import LABEL, KeySet
from kinfold.operators.selection import LabelledSelection
from kinfold.plans.relations import Relation, Tables
from kinfold.plans.routes import Routes
from kinfold.plans.seeds import Seed

MAX_TAGS_PER_KEY = 32


class Attribution(LabelledSelection):
    """A selection that attributes each row to all the seeds that reach it.

    A seed is identified by its label, which appears as the `seed` column in results. A row's label is
    a short array of tags, each normally identifying one seed. When a key has more than `max_tags`
    distinct tags, they are compacted into a *hub*, whose member seeds are stored once in a separate
    table. If a million seeds share a key with a million dependent rows, the rows are aggregated per
    hub and the totals are then joined to its members. Results are exact with or without hubs.

    Hub ids are content hashes, so keys with the same tags share a hub. A key's largest hubs stay in its
    label instead of being compacted, which avoids copying their members. A hub's members are only
    reprocessed when it co-occurs with hubs at least as large, once per distinct combination.

    `route`, an expression like the seed labels, restricts each seed to a list of relation ids.
    """

    def __init__(
        self,
        tables: Tables,
        routes: Routes,
        seeds: Iterable[Seed],
        route: Column | None = None,
        max_tags: int = MAX_TAGS_PER_KEY,
    ):
        relation_ids = {relation.relation_id for relation in routes.relations}
        if route is not None and len(relation_ids) < len(routes.relations):
            raise InvalidCall(
                "seeds can be confined to routes only if relations have distinct ids"
            )
        self._max_tags = max_tags
        self._route_field = [] if route is None else ["route"]
        self._members: list[scratch.MaterializedTable] = []
        self._seed_totals: dict[KeySet, int | None] = {}
        tag_fields = (
            F.lit(None).cast("string"),
            F.lit(1.0),
            *(route.alias(name) for name in self._route_field),
        )
        tagged_seeds = [
            seed.relabelled(lambda label: F.array(_make_tag(label, *tag_fields)))
            for seed in seeds
        ]
        super().__init__(
            tables,
            routes,
            tagged_seeds,
            across=None if route is None else _filter_tags_by_relation,
        )

    def arrivals(self) -> Attribution:
        """Return a view that counts each route-restricted seed only in the table where its route ends."""

        def filter_terminal_tags(table: str, tags: Column) -> Column:
            outgoing_ids = F.lit(
                [r.relation_id for r in self.routes.leaving(table)]
            ).cast("array<bigint>")
            return _null_if_empty(
                F.filter(
                    tags, lambda tag: ~F.arrays_overlap(tag["route"], outgoing_ids)
                )
            )

        view = copy(self)
        view._entries = self._relabelled_entries(filter_terminal_tags)
        return view

    def first_seeds(self) -> LabelledSelection:
        """Return a view that labels each row with only the minimum seed that reaches it."""
        view = LabelledSelection(self.tables, self.routes, seeds=[])
        view.hot_keys = self.hot_keys
        view._entries = self._relabelled_entries(
            lambda _, tags: F.array_min(tags["seed"])
        )
        return view

    def weights(self) -> DataFrame:
        """Return the selected row counts of all tables as `table_name`, `n_rows` and the label."""
        return union_all(
            self.tallies(table)
            .filter("hit")
            .select(F.lit(table).alias("table_name"), "n_rows", LABEL)
            for table in self.routes.hops
        )

    def footprints(self) -> DataFrame:
        """Return one row per seed that selects any rows, with a row count column for each table."""
        counts = {
            table: F.when(F.col("table_name") == table, F.col("n_rows")).otherwise(0)
            for table in self.routes.hops
        }
        return self.sum_per_seed(self.weights(), **counts)

    def sum_per_seed(self, labelled_df: DataFrame, /, **measures: Column) -> DataFrame:
        """Sum `measures` per seed over the labelled rows that the seed reaches."""
        measures_df = labelled_df.select(
            LABEL, *(value.alias(name) for name, value in measures.items())
        )
        sum_exprs = [F.sum(name).alias(name) for name in measures]
        if self._members:
            seed_rows, group_rows, members = self._split(scratch.save(measures_df).rows)
            group_totals = scratch.save(group_rows.groupBy("_crowd").agg(*sum_exprs))
            measures_df = union_all(
                [seed_rows, lookup(members, group_totals, ["_crowd"])]
            )
        else:
            measures_df = _explode_seeds(measures_df)
        return measures_df.groupBy("seed").agg(*sum_exprs)

    def sum_over_seeds(
        self, labelled_df: DataFrame, seed_metrics: scratch.MaterializedTable
    ) -> DataFrame:
        """Add the sums of `seed_metrics` over the seeds that reach each labelled row.

        `seed_metrics` must have one row per `seed`, and all its other columns must be numeric.
        """
        sum_exprs = [
            F.sum(name).alias(name)
            for name in seed_metrics.rows.columns
            if name != "seed"
        ]
        labels = labelled_df.select(LABEL).distinct()
        if self._members:
            seed_rows, group_rows, members = self._split(scratch.save(labels).rows)
            group_totals = scratch.save(
                lookup(members, seed_metrics, ["seed"])
                .groupBy("_crowd")
                .agg(*sum_exprs)
            )
            partial_sums = union_all(
                [
                    lookup(seed_rows, seed_metrics, ["seed"]),
                    lookup(group_rows, group_totals, ["_crowd"]),
                ]
            )
        else:
            partial_sums = lookup(_explode_seeds(labels), seed_metrics, ["seed"])
        return lookup(
            labelled_df,
            scratch.save(partial_sums.groupBy(LABEL).agg(*sum_exprs)),
            [LABEL],
        )

    def count_seeds(self, labelled_df: DataFrame, output_column: str) -> DataFrame:
        """Add the number of distinct seeds that reach each labelled row as `output_column`."""
        tag_count = F.size(LABEL).cast("bigint")
        if not self._members:
            return labelled_df.withColumn(output_column, tag_count)
        rows_with_hubs = labelled_df.filter(F.size(_hubs()) > 0)
        rows_without_hubs = labelled_df.filter(F.size(_hubs()) == 0)
        labels = scratch.save(rows_with_hubs.select(LABEL).distinct()).rows
        seed_rows, group_rows, members = self._split(labels)
        group_sizes = scratch.save(
            members.groupBy("_crowd").agg(F.count("*").alias(output_column))
        )
        partial_counts = union_all(
            [
                seed_rows.withColumn(output_column, F.lit(1)),
                lookup(group_rows, group_sizes, ["_crowd"]),
            ]
        )
        counts = scratch.save(
            partial_counts.groupBy(LABEL).agg(F.sum(output_column).alias(output_column))
        )
        return rows_without_hubs.withColumn(output_column, tag_count).unionByName(
            lookup(rows_with_hubs, counts, [LABEL])
        )

    def one_row_per_seed(self, labelled_df: DataFrame) -> DataFrame:
        """Explode each labelled row into one row per seed that reaches it."""
        if not self._members:
            return _explode_seeds(labelled_df).drop(LABEL)
        seed_rows, group_rows, members = self._split(scratch.save(labelled_df).rows)
        return union_all([seed_rows, group_rows.join(members, "_crowd")]).drop(
            LABEL, "_crowd"
        )

    def _split(self, labelled_df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Split each row's seeds into disjoint groups, one per hub, plus the ungrouped seeds.

        A row's hubs are sorted by descending size. The group key `_crowd` is a prefix of that list and
        represents the members of its last hub that are not in any earlier hub. Returns three DataFrames:
        one row per seed outside all the row's hubs, one row per group, and the group memberships.
        """
        df = labelled_df.withColumn("_crowd", _hubs())
        rows_with_hubs = df.filter(F.size("_crowd") > 0)
        prefixes = F.transform(
            "_crowd", lambda _, index: F.slice("_crowd", 1, index + 1)
        )
        group_rows = rows_with_hubs.withColumn("_crowd", F.explode(prefixes))
        last_hubs = scratch.save(
            group_rows.select("_crowd")
            .distinct()
            .withColumn("hub", F.element_at("_crowd", -1))
        )
        preceding_hubs = F.slice("_crowd", 1, F.size("_crowd") - 1)
        last_hub_seeds = lookup(self._all_members(), last_hubs, ["hub"]).select(
            "_crowd", "seed", preceding_hubs.alias("_others")
        )
        exploded_df = _explode_seeds(rows_with_hubs)
        label_seeds = exploded_df.select(
            "_crowd", "seed", F.col("_crowd").alias("_others")
        ).distinct()

        candidates = last_hub_seeds.union(label_seeds).withColumn(
            "hub", F.explode_outer("_others")
        )
        joined_df = candidates.join(
            self._all_members().withColumn("_found", F.lit(1)), ["hub", "seed"], "left"
        )
        is_ungrouped = F.size("_others") == F.size("_crowd")
        unmatched = joined_df.groupBy(
            "_crowd", "seed", is_ungrouped.alias("_in_none")
        ).agg(F.count("_found").alias("_found"))
        unmatched = scratch.save(unmatched.filter(F.col("_found") == 0).drop("_found"))
        ungrouped_rows = lookup(
            exploded_df,
            unmatched.view(unmatched.rows.filter("_in_none")),
            ["_crowd", "seed"],
            "left_semi",
        )
        seed_rows = union_all(
            [_explode_seeds(df.filter(F.size("_crowd") == 0)), ungrouped_rows]
        )
        return (
            seed_rows,
            group_rows,
            unmatched.rows.filter(~F.col("_in_none")).drop("_in_none"),
        )

    def _differ(self, previous: KeySet, current: KeySet) -> bool:
        """Detect changes by comparing key and seed counts, which suffices because seeds are only ever added."""
        if previous.n_keys != current.n_keys:
            return True
        for key_set in {previous, current} - self._seed_totals.keys():
            self._seed_totals[key_set] = (
                self.count_seeds(key_set.rows, "_seeds").agg(F.sum("_seeds")).first()[0]
            )
        return self._seed_totals[previous] != self._seed_totals[current]

    def _merge_in_row(self, labels: list[Column]) -> Column:
        return F.array_distinct(
            F.concat(*(F.coalesce(tags, F.array()) for tags in labels))
        )

    def _merge_by_key(self, labelled_df: DataFrame, keys: list[str]) -> KeySet:
        group_keys = [*keys, *self._route_field]
        tags = labelled_df.select(*keys, F.inline_outer(LABEL)).distinct()
        # Spark applies this rank limit before the shuffle, so a hot key sends few rows to collect_list.
        rank = F.row_number().over(
            Window.partitionBy(*group_keys).orderBy(
                F.desc("size"), F.desc("hub"), "seed"
            )
        )
        top_tags = tags.withColumn("_rank", rank).filter(
            F.col("_rank") <= self._max_tags
        )
        top_tags = top_tags.select(
            *group_keys,
            F.struct("size", "hub", "seed", *self._route_field).alias("_tag"),
        )
        digests = [
            F.hex(
                F.bit_xor(
                    F.when(F.col("size") > 0, F.xxhash64(F.lit(salt), "hub", "seed"))
                )
            )
            for salt in (0, 1)
        ]
        aggregated_df = (
            union_all([top_tags, tags])
            .groupBy(*group_keys)
            .agg(
                F.sort_array(F.collect_list("_tag"), asc=False).alias(LABEL),
                (F.count("size") > self._max_tags).alias("_crowded"),
                F.concat_ws("-", *digests).alias("hub"),
                F.min("seed").alias("seed"),
                F.sum("size").alias("size"),
            )
        )
        retained_hubs = F.filter(
            F.slice(LABEL, 1, self._max_tags // 2), lambda tag: tag["hub"].isNotNull()
        )
        hub_size = F.col("size") - F.aggregate(
            retained_hubs, F.lit(0.0), lambda acc, tag: acc + tag["size"]
        )
        hub_tag = _make_tag(
            F.col("seed"),
            F.col("hub"),
            F.greatest(hub_size, F.lit(1.0)),
            *self._route_field,
        )
        compaction = F.struct(
            F.col("hub").alias("_new"),
            retained_hubs["hub"].alias("_kept"),
            *self._route_field,
        )
        merged_df = aggregated_df.select(
            *keys,
            F.when(F.col("_crowded"), F.array_append(retained_hubs, hub_tag))
            .otherwise(F.col(LABEL))
            .alias(LABEL),
            F.when(F.col("_crowded"), F.array(compaction)).alias("_foldings"),
        )
        if self._route_field:
            agg_exprs = [
                F.flatten(F.collect_list(name)).alias(name)
                for name in (LABEL, "_foldings")
            ]
            merged_df = merged_df.groupBy(*keys).agg(*agg_exprs)
        materialized = scratch.save(
            merged_df, n_hubs=F.count_if(F.size("_foldings") > 0)
        )
        if materialized.measures["n_hubs"]:
            representative_keys = scratch.save(
                materialized.rows.select(*keys, F.inline("_foldings")).dropDuplicates(
                    ["_new"]
                )
            )
            compacted_tags = lookup(tags, representative_keys, group_keys).filter(
                ~null_as_false(F.array_contains("_kept", F.col("hub")))
            )
            self._record_members(compacted_tags.select("_new", "seed", "hub"))
        return KeySet(materialized.view(materialized.rows.drop("_foldings")))

    def _record_members(self, compacted_tags: DataFrame) -> None:
        """Save the member seeds of each new hub, expanding any nested hubs."""
        members = scratch.save(compacted_tags, n_nested=F.count("hub"))
        if members.measures["n_nested"]:
            nested_hubs = scratch.save(members.rows.select("_new", "hub").dropna())
            nested_members = lookup(self._all_members(), nested_hubs, ["hub"])
            members = scratch.save(
                members.rows.unionByName(nested_members).drop("hub").distinct()
            )
        self._members.append(members)

    def _all_members(self) -> DataFrame:
        return scratch.read_materialized_tables(list(self._members)).select(
            F.col("_new").alias("hub"), "seed"
        )


def _make_tag(seed: Column, hub: Column, size: Column, *route: Column | str) -> Column:
    """Build a tag struct.

    For a hub, `size` is an upper bound on its member count and `seed` is the minimum seed that reaches
    the tagged rows.
    """
    return F.struct(size.alias("size"), hub.alias("hub"), seed.alias("seed"), *route)


def _hubs() -> Column:
    """Return the distinct hub ids in a row's label, sorted by descending size."""
    return F.array_distinct(F.array_compact(F.sort_array(LABEL, asc=False)["hub"]))


def _null_if_empty(tags: Column) -> Column:
    return F.when(F.size(tags) > 0, tags)


def _filter_tags_by_relation(tags: Column, relation: Relation) -> Column:
    return _null_if_empty(
        F.filter(tags, lambda tag: F.array_contains(tag["route"], relation.relation_id))
    )


def _explode_seeds(labelled_df: DataFrame) -> DataFrame:
    return labelled_df.withColumn(
        "seed", F.explode(F.array_distinct(F.col(f"{LABEL}.seed")))
    )
