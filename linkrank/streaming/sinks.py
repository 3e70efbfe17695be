"""Streaming table sinks with exactly-once semantics across restarts.

Each sink stores its table and checkpoint under one directory, so the two cannot be mismatched.
``start`` processes all available input and stops, or runs indefinitely if given a trigger
``interval`` such as ``"1 minute"``. Updated tables retain all versions unless the session sets
``spark.linkrank.keepSnapshots``; a running stream then expires the older versions that it wrote.
"""

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linkrank.jobs.tables import LinkTable
from linkrank.operators.changes import usable_changes
from linkrank.operators.pagerank import WIKI_ITERATIONS, pagerank
from linkrank.plans.settings import KEEP_SNAPSHOTS, overridden, get_setting
from linkrank.sources.versioned import VersionedTable

# Defaults for stateful queries. Session settings take precedence.
_STATE_STORE_DEFAULTS = {
    # State grows with the graph, so keep it off-heap and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # In update mode an empty micro-batch emits nothing; the next non-empty one evicts old state.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class AppendSink:
    """Sink that appends streaming rows to a Parquet table."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start appending ``stream_df``. Spark's file sink log hides files from failed batches."""
        writer = stream_df.writeStream.format("parquet").option(
            "path", f"{self._folder}/table"
        )
        return _start_query(writer, self._folder, interval)

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        return self._spark.read.parquet(f"{self._folder}/table")


class UpsertSink:
    """Sink that upserts the latest results of a streaming aggregation into a keyed table."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ):
        self._folder = folder
        self._table = _open_result_table(spark, folder, schema, keys)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start upserting each batch's updated rows. Writes are idempotent on batch replay."""
        writer = stream_df.writeStream.outputMode("update").foreachBatch(self._store)
        spark = stream_df.sparkSession
        defaults = {
            key: value
            for key, value in _STATE_STORE_DEFAULTS.items()
            if not spark.conf.get(key, None)
        }
        with overridden(spark, defaults):
            return _start_query(writer, self._folder, interval)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._table.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if self._table.has(label):
            # Spark commits a batch's state only when all of its rows have been consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._table.upsert(batch_df, label)


class RankSink:
    """Sink that recomputes and publishes wiki ranks whenever a batch changes the graph."""

    def __init__(
        self, spark: SparkSession, folder: str, iterations: int = WIKI_ITERATIONS
    ):
        self._folder = folder
        self._iterations = iterations
        self._links = LinkTable(
            spark, f"{folder}/links", _get_snapshot_retention(spark)
        )
        self._ranks = _open_result_table(
            spark, folder, "id string, rank double", ["id"]
        )

    def load(self, edges: DataFrame) -> None:
        """Load the initial link snapshot unless it is already stored. It never expires."""
        LinkTable(edges.sparkSession, f"{self._folder}/links").load(edges)

    def start(self, changes: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start merging each batch into the link table and publishing the updated ranks."""
        return _start_query(
            changes.writeStream.foreachBatch(self._refresh), self._folder, interval
        )

    def read(self) -> DataFrame:
        """Read the most recently published ranks."""
        return self._ranks.read()

    def _refresh(self, changes: DataFrame, batch_id: int) -> None:
        """Merge a batch and recompute ranks unless the last commit has the same graph digest."""
        commits = self._ranks.commits()
        if commits and usable_changes(changes).isEmpty():
            return
        self._links.merge(changes, str(batch_id))
        edges = self._links.read().select("src", "dst").persist(StorageLevel.DISK_ONLY)
        try:
            graph_digest = (
                f"graph{edges.agg(bit_xor(xxhash64('src', 'dst'))).first()[0]}"
            )
            if not commits or not commits[-1].label.endswith(graph_digest):
                self._ranks.replace(
                    pagerank(edges, self._iterations),
                    f"batch-{batch_id}-{graph_digest}",
                )
        finally:
            edges.unpersist()


def _get_snapshot_retention(spark: SparkSession) -> int | None:
    return get_setting(spark, KEEP_SNAPSHOTS) or None


def _open_result_table(
    spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
) -> VersionedTable:
    retention = _get_snapshot_retention(spark)
    return VersionedTable(
        spark, f"{folder}/table", schema, keys, keep_snapshots=retention
    )


def _start_query(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )
