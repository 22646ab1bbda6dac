"""Join paths specified in a request as an array of hops, each of which may use a composite key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.errors import InvalidCall
from kinfold.functions.keys import null_as_false
from kinfold.plans.relations import Relation, Tables, key_type_family_lookup

HOPS_SCHEMA = "array<struct<lefttable: string, leftkeys: array<string>, righttable: string, rightkeys: array<string>>>"
# Alias suffix for a table that appears again later in a path, followed by the number of later visits.
_REVISIT_MARKER = "__revisited_"


def parse_hops(path: Column) -> Column:
    """Parse a VARIANT into lower-case hops: empty if it is missing or null, null if it is not an array."""

    def lowercase_hop(hop: Column) -> Column:
        fields = {}
        for side in ("left", "right"):
            fields[f"{side}table"] = F.lower(hop[f"{side}table"])
            fields[f"{side}keys"] = F.transform(
                hop[f"{side}keys"], lambda key: F.lower(key)
            )
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    parsed_hops = F.transform(F.try_variant_get(path, "$", HOPS_SCHEMA), lowercase_hop)
    return F.when(
        path.isNull() | F.is_variant_null(path), F.array().cast(HOPS_SCHEMA)
    ).otherwise(parsed_hops)


def hop_error_conditions(
    hops: Column, master: Column, target: Column, tables: Tables
) -> dict[str, Column]:
    """Return the error conditions for a path from `master` to `target`, keyed by error code."""
    type_families = key_type_family_lookup(tables)

    def get_type_families(hop: Column, side: str) -> Column:
        families_by_column = F.try_element_at(type_families, hop[f"{side}table"])
        return F.transform(
            hop[f"{side}keys"], lambda key: F.try_element_at(families_by_column, key)
        )

    def has_valid_key_counts(hop: Column) -> Column:
        return null_as_false(
            (F.array_size(hop["leftkeys"]) == F.array_size(hop["rightkeys"]))
            & (F.size(hop["leftkeys"]) > 0)
        )

    def has_compatible_keys(hop: Column) -> Column:
        left_keys_resolved = F.forall(
            get_type_families(hop, "left"), lambda family: family.isNotNull()
        )
        return null_as_false(
            left_keys_resolved
            & (get_type_families(hop, "left") == get_type_families(hop, "right"))
        )

    is_valid_path = F.array_append(hops["lefttable"], target) == F.array_prepend(
        hops["righttable"], master
    )
    return {
        "unequal_keys": ~F.forall(hops, has_valid_key_counts),
        "unknown_key": ~F.forall(hops, has_compatible_keys),
        "bad_path": ~null_as_false(is_valid_path),
    }


def resolve_hops(
    tables: Tables, requests: DataFrame, max_relations: int = 100_000
) -> tuple[Tables, list[Relation], DataFrame]:
    """Convert the `hops` of valid requests to relations and add each request's `route` of relation ids.

    A table that appears more than once in a path is aliased for every visit but the last, so the
    tables are returned too. Only distinct hops are collected to the driver, up to `max_relations`.
    """
    path_tables = F.array_prepend(F.col("hops.righttable"), F.col("master_table"))

    def alias_table(table: Column, index: Column) -> Column:
        n_later_visits = F.size(
            F.filter(
                path_tables,
                lambda other, other_index: (other == table) & (other_index > index),
            )
        )
        return F.when(n_later_visits == 0, table).otherwise(
            F.concat(table, F.lit(_REVISIT_MARKER), n_later_visits)
        )

    def apply_aliases(hop: Column, index: Column) -> Column:
        return hop.withField("lefttable", F.get("_visits", index)).withField(
            "righttable", F.get("_visits", index + 1)
        )

    aliased_df = requests.withColumn("_visits", F.transform(path_tables, alias_table))
    aliased_df = aliased_df.withColumns(
        {
            "hops": F.transform("hops", apply_aliases),
            "master_table": F.get("_visits", 0),
        }
    )
    hops = aliased_df.select(F.explode("hops").alias("hop")).distinct()
    hops = hops.select("hop.*", F.xxhash64("hop")).take(max_relations + 1)
    if len(hops) > max_relations:
        raise InvalidCall(f"the requests name more than {max_relations} different hops")
    relations = [
        Relation(left, tuple(left_keys), right, tuple(right_keys), relation_id)
        for left, left_keys, right, right_keys, relation_id in hops
    ]
    aliases = {
        r.parent: tables[r.parent.partition(_REVISIT_MARKER)[0]] for r in relations
    }
    routed_df = aliased_df.withColumn(
        "route", F.transform("hops", lambda hop: F.xxhash64(hop))
    )
    return {**tables, **aliases}, relations, routed_df.drop("_visits", "hops")
