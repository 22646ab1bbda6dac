"""File stream sources and an exactly-once micro-batch sink."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from kinfold import scratch
from kinfold.files import ManagedFolder, list_names
from kinfold.session import run_concurrently
from kinfold.sources.keyed import KeyedTable
from kinfold.sources.store import Part, TableStore

MAX_BYTES_PER_BATCH = 64 << 30
# The streams never drop late data, so their state must be able to grow beyond the JVM heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_inbox(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files arriving under `path` in micro-batches of bounded size."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(path)
    )


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Resume from the checkpoint, process all available input, and stop the query."""
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def backfill(
    tables: Sequence[DataFrame],
    job: Callable[..., DataStreamWriter],
    work_dir: str,
    n_deliveries: int = 3,
) -> None:
    """Replay static tables through a streaming job that takes one stream per table.

    All rows are split randomly across `n_deliveries` deliveries, so they arrive in no particular order.
    The job stops after each delivery and resumes from its checkpoint, as a scheduled job would.
    """
    spark = tables[0].sparkSession
    staging = ManagedFolder(spark, work_dir, "feed-")

    def partition_table(table_index: int) -> None:
        df = tables[table_index]
        outbox = f"{staging.path}/outbox_{table_index}"
        assigned_df = df.withColumn("_delivery", F.floor(F.rand(seed=0) * n_deliveries))
        assigned_df.write.partitionBy("_delivery").parquet(outbox)
        for missing in {f"_delivery={n}" for n in range(n_deliveries)} - set(
            list_names(spark, outbox)
        ):
            df.filter(F.lit(False)).write.parquet(f"{outbox}/{missing}")

    run_concurrently(spark, partition_table, range(len(tables)))
    for delivery in range(n_deliveries):
        streams = []
        for table_index, df in enumerate(tables):
            staging.move(
                f"outbox_{table_index}/_delivery={delivery}",
                f"inbox_{table_index}/{delivery}",
            )
            streams.append(
                read_inbox(spark, f"{staging.path}/inbox_{table_index}/*", df.schema)
            )
        run_available_now(job(*streams), f"{staging.path}/checkpoint")


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Pass each micro-batch to `process_batch` as a materialised DataFrame that can be read repeatedly.

    Materialising the batch runs the stream's stateful operators exactly once, and lets `process_batch`
    use the caller's session, where adaptive query execution is not disabled as it is for streams.
    `ROCKSDB_STATE_CONF` is applied to that session, except for keys that are already set.
    """
    spark = stream.sparkSession
    for name, value in ROCKSDB_STATE_CONF.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope():
            process_batch(scratch.save(batch_df, reader=spark).rows, batch_id)

    return stream.writeStream.outputMode(output_mode).foreachBatch(on_batch)


def publish_each_batch(
    stream: DataFrame,
    store: TableStore,
    stage_batch: Callable[[DataFrame], dict[str, Part]],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Stage and publish each micro-batch idempotently, skipping published batches replayed after a crash.

    The store must be used exclusively by this stream and its checkpoint.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not store.has_published(f"batch {batch_id}"):
            store.publish(stage_batch(batch_df), f"batch {batch_id}")

    return for_each_batch(stream, publish_batch, output_mode)


def upsert_changes(aggregate_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Keep a stored table in sync with a streaming aggregate by upserting only the changed rows."""
    return publish_each_batch(
        aggregate_df,
        table.store,
        lambda changed_df: {table.name: table.stage_upsert(changed_df)},
        "update",
    )
