"""Stream processing of archive and delete requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from kinfold.functions.rows import union_all
from kinfold.jobs.requests import apply_requests, store_requests
from kinfold.jobs.run import Run
from kinfold.operators.requests import validate_cascade_requests
from kinfold.plans.relations import Relation
from kinfold.streaming.inbox import for_each_batch


def process_requests(
    requests: DataFrame, first_run: Run, relations: Sequence[Relation]
) -> DataStreamWriter:
    """Apply each micro-batch of requests as one run; batch n is the nth run after `first_run`.

    Redelivered requests are deduplicated, and a replayed batch resumes its run. Relations are resolved
    against both the warehouse's source tables and the live tables, so the rows removed don't depend on
    arrival order, and rows appended later are removed with their parents. Retain the source for
    as long as the stream runs, even after it is listed as superseded.
    """
    source = first_run.warehouse.source
    live = first_run.live

    def union_live_and_source(table: str) -> DataFrame:
        has_changed = table in source and live.parts(table)
        return union_all([live[table], source[table]]) if has_changed else live[table]

    def process_batch(validated_df: DataFrame, batch_id: int) -> None:
        run = first_run.following(batch_id)
        lookup_tables = {table: union_live_and_source(table) for table in live}
        apply_requests(
            run, relations, store_requests(run, validated_df).accepted, lookup_tables
        )

    return for_each_batch(
        validate_cascade_requests(requests, source).dropDuplicates(["requestid"]),
        process_batch,
    )
