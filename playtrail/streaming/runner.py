"""Start streaming queries whose micro-batches commit to a store exactly once."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtrail.sources import files
from playtrail.sources.store import Commit, Store


def start_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Commit, DataFrame], object],
    every: str | None = None,
    output_mode: str = "append",
    then: Callable[[], object] = lambda: None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch in its own commit, and call ``then`` after each commit.

    With a trigger interval ``every``, such as ``"30 minutes"``, the stream keeps running; otherwise it stops
    after processing all available data. The checkpoint is kept in the store under ``name``, and a restarted
    stream resumes from it. Spark may replay the last batch after a crash, so each commit records its
    batch ID and an already committed batch writes nothing.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress_key = f"{name}/{store.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        with store.commit() as commit:
            if batch_id > commit.marks.get(progress_key, -1):
                process_batch(commit, batch_df)
                commit.marks[progress_key] = batch_id
            else:
                # Consume the replayed batch anyway: the streaming state only advances as its rows are read.
                batch_df.write.format("noop").mode("append").save()
        then()

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .trigger(**_trigger_options(every))
        .foreachBatch(commit_batch)
    )
    return writer.start(checkpointLocation=_checkpoint_path(store, name))


def start_polling(
    store: Store,
    name: str,
    poll: Callable[[Commit], object],
    every: str | None = None,
    then: Callable[[], object] = lambda: None,
) -> StreamingQuery:
    """Like ``start_stream``, but ``poll`` discovers its own input and records what it ingested in the commit.

    Progress is tracked only in the store, so a replayed or empty batch commits nothing.
    """

    def commit_batch(*_) -> None:
        with store.commit() as commit:
            poll(commit)
        then()

    ticks = store.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    writer = ticks.writeStream.trigger(**_trigger_options(every)).foreachBatch(
        commit_batch
    )
    return writer.start(checkpointLocation=_checkpoint_path(store, name))


def get_batch_files(store: Store, name: str) -> DataFrame:
    """Return the file paths in the current micro-batch of a single-directory stream, read from its checkpoint.

    The file source logs every file it listed for the batch, including empty files, which produce no rows.
    """
    spark = store.spark
    checkpoint = _checkpoint_path(store, name)
    batch_id = spark.sparkContext.getLocalProperty("streaming.sql.batchId")
    offset = json.loads(
        files.read_text(spark, f"{checkpoint}/offsets/{batch_id}").splitlines()[-1]
    )["logOffset"]
    log_path = f"{checkpoint}/sources/0/{offset}"
    entries = spark.read.json(
        log_path if files.exists(spark, log_path) else f"{log_path}.compact",
        "path STRING, batchId LONG",
    )
    return entries.filter(F.col("batchId") == offset).select("path")


def _trigger_options(every: str | None) -> dict:
    return {"processingTime": every} if every else {"availableNow": True}


def _checkpoint_path(store: Store, name: str) -> str:
    return f"{store.root}/streams/{name}"
