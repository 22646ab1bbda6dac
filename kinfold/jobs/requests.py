"""Process queues of JSON requests, with one run per queue.

Archived rows are written to the requested schemas and tables (see `functions.names.to_storage_name`),
where they can be read, purged and restored like rows archived by a direct call.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold import scratch
from kinfold.functions.names import stored_names
from kinfold.functions.rows import table_checksum, union_all
from kinfold.jobs.moves import Move, TableOutcome
from kinfold.jobs.run import Run
from kinfold.operators.joins import lookup
from kinfold.operators.keysets import LABEL
from kinfold.operators.queue import attribute_requests, select_with_min_claim
from kinfold.operators.requests import RAW_COLUMNS, SEED_COLUMNS
from kinfold.operators.structured_paths import resolve_hops
from kinfold.plans.relations import Relation, Tables


class RequestQueue(NamedTuple):
    accepted: DataFrame
    quarantined: DataFrame


def store_requests(
    run: Run, validated_df: DataFrame, name: str = "requests"
) -> RequestQueue:
    """Deduplicate validated requests and store them as the records `accepted_<name>` and `quarantined_<name>`.

    Accepted requests are typed. Quarantined requests keep their raw text, with the reason in `status`.
    A run can store only one queue per name; storing the same queue again is a no-op.
    """
    record_names = f"accepted_{name}", f"quarantined_{name}"
    with scratch.scope():
        queue = scratch.save(
            validated_df.distinct(), basis=table_checksum(validated_df.schema)
        )
        if not run.has_recorded(record_names[0], **queue.measures):
            is_valid = F.col("status") == "valid"
            accepted_df = queue.rows.filter(is_valid).drop(*RAW_COLUMNS)
            quarantined_df = queue.rows.filter(~is_valid).select(
                "requestid", "status", *RAW_COLUMNS
            )
            records = dict(zip(record_names, (accepted_df, quarantined_df)))
            run.warehouse.records.add_all(records, run.run_id, **queue.measures)
    return RequestQueue(*map(run.recorded, record_names))


def record_seed_values(run: Run, accepted_df: DataFrame) -> DataFrame:
    """Store the distinct requested seed values per operation, master table and column."""
    return run.record(
        "seed_values", accepted_df.select("operation", *SEED_COLUMNS).distinct
    )


def apply_requests(
    run: Run,
    relations: Sequence[Relation],
    accepted_df: DataFrame,
    linked_in: Tables | None = None,
) -> dict[str, TableOutcome]:
    """Apply archive and delete requests in a single run, moving each row once.

    A row selected by any archive request is written to the schema of the first such request, with the
    name stored verbatim in `archive_schema`. All other selected rows are deleted.

    Relations are traversed in `linked_in`, which defaults to the live tables. Pass a snapshot from
    before earlier queues were applied to also find rows whose parents have already been removed.
    """
    claim = F.struct(
        (F.col("operation") == "delete").alias("deletes"), "requestid", "archive_schema"
    )
    tables = run.live if linked_in is None else linked_in

    def prepare_move() -> Move:
        selection = select_with_min_claim(tables, relations, accepted_df, claim)
        min_claim = F.col(LABEL)
        schema = min_claim["archive_schema"].alias("archive_schema")
        splits = run.split(
            selection,
            selection.routes.hops,
            deletes=min_claim["deletes"],
            extra_columns=(schema,),
        )
        for table, split in splits.items():
            splits[table] = replace(
                split,
                destination=_destination_struct(
                    min_claim["archive_schema"], F.lit(table)
                ),
            )
        return Move(selection.routes, splits)

    return run.execute(
        f"apply cascade requests, {_described(accepted_df)},", prepare_move
    )


def apply_table_requests(
    run: Run,
    relations: Sequence[Relation],
    accepted_df: DataFrame,
    linked_in: Tables | None = None,
) -> DataFrame:
    """Apply single-table requests in one run and return them with `n_selected` and `n_taken` row counts.

    Each row is attributed to the first archive request that selects it and tagged with its `requestid`.
    If no archive request selects it, it is attributed to the first delete request.
    """
    selection_keys = [*SEED_COLUMNS, "route"]
    is_delete = (F.col("operation") == "delete").alias("deletes")
    first_request = F.min(
        F.struct(is_delete, "requestid", "archive_schema", "archive_table")
    ).alias("seed")

    def prepare_move() -> Move:
        deduplicated = accepted_df.groupBy(*selection_keys, "target_table").agg(
            first_request
        )
        deduplicated = scratch.save(deduplicated, targets=F.collect_set("target_table"))
        tables = run.live if linked_in is None else linked_in
        attribution = attribute_requests(
            tables, relations, deduplicated.rows, F.col("seed")
        ).arrivals()
        weights_df = scratch.save(
            attribution.weights().groupBy(LABEL).agg(F.sum("n_rows").alias("n_rows"))
        ).rows
        selected_df = deduplicated.rows.join(
            attribution.sum_per_seed(weights_df, n_selected=F.col("n_rows")), "seed"
        )
        selected_df = lookup(
            accepted_df,
            scratch.save(selected_df.select(*selection_keys, "n_selected")),
            selection_keys,
        )
        first_request_id = F.array_min(F.col(f"{LABEL}.seed"))["requestid"].alias(
            "requestid"
        )
        removed_counts_df = weights_df.groupBy(first_request_id).agg(
            F.sum("n_rows").alias("n_taken")
        )
        counts_df = selected_df.select("requestid", "n_selected").join(
            removed_counts_df, "requestid", "left"
        )
        run.warehouse.records.add("table_request_counts", counts_df, run.run_id)

        min_claim = F.col(LABEL)
        splits = run.split(
            attribution.first_seeds(),
            sorted(deduplicated.measures["targets"]),
            deletes=min_claim["deletes"],
            extra_columns=(min_claim["requestid"].alias("requestid"),),
            destination=_destination_struct(
                min_claim["archive_schema"], min_claim["archive_table"]
            ),
        )
        return Move(attribution.routes, splits)

    run.execute(f"apply table requests, {_described(accepted_df)},", prepare_move)
    report_df = accepted_df.join(
        run.recorded("table_request_counts"), "requestid", "left"
    )
    return report_df.fillna(0, ["n_selected", "n_taken"])


def apply_structured_requests(
    runs: Mapping[str, Run], accepted_df: DataFrame
) -> DataFrame:
    """Run `apply_table_requests` for requests with explicit `hops` and a `source_schema`.

    `runs` maps each source schema to its run. Returns `requestid`, `n_selected` and `n_taken`.
    """
    reports = []
    for schema, run in runs.items():
        tables, relations, requests_df = resolve_hops(
            run.live, accepted_df.filter(F.col("source_schema") == schema)
        )
        reports.append(
            apply_table_requests(run, relations, requests_df, linked_in=tables)
        )
    return union_all(reports).select("requestid", "n_selected", "n_taken")


def _destination_struct(schema: Column, table: Column) -> Column:
    return F.struct(
        stored_names(schema).alias("schema"), stored_names(table).alias("table")
    )


def _described(requests_df: DataFrame) -> str:
    return requests_df.agg(table_checksum(requests_df.schema)).first()[0]
