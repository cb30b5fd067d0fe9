"""Storage for intermediate results that tolerates executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kumopost.session import temporary_setting
from kumopost.sources.files import Files


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach: the one named by `spark.checkpoint.dir`.

    Where that is unset, a local session gets a temporary folder and a cluster session is refused.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="kumopost-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if given, otherwise a unique per-run path under the shared directory."""
    return (
        str(out_dir) if out_dir else f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}"
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across the writes in a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, truncating its lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `materialize` whose temporary tables are deleted when the `with` block exits.

    The tables are Parquet, so later steps get column pruning and accurate size statistics. A checkpoint keeps
    its plan's size estimate instead, which an iterative self-join squares on every iteration. A write's
    shuffle files are never reused, so Spark is configured to clean them up immediately.
    """
    with Files(spark, get_shared_dir(spark)).own_folder() as scratch_dir:

        def write_scratch_table(rows: DataFrame) -> DataFrame:
            path = f"{scratch_dir}/{uuid.uuid4().hex}"
            with temporary_setting(
                spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
            ):
                rows.write.parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        yield write_scratch_table
