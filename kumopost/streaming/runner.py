"""Run a streaming query over all available input, then stop.

These jobs must not drop late data, so no watermark could ever evict rows from Spark's state store. They
keep state in their output tables instead. Each batch is merged idempotently, so at-least-once
batch replay after a restart gives exactly-once results.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame


def catch_up(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    job_name: str,
) -> None:
    """Run `process_batch` on every pending micro-batch, checkpointing progress after each."""
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{out_dir}/progress/{job_name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
