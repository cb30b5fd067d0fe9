"""Mount a local directory under ViewFs, a scheme only Hadoop file systems can open. No server is required."""

import uuid
from pathlib import Path

from pyspark.sql import SparkSession


def mount_with_viewfs(spark: SparkSession, local_dir: Path) -> str:
    mount_table = f"t{uuid.uuid4().hex}"
    spark.sparkContext._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./out", local_dir.as_uri()
    )
    return f"viewfs://{mount_table}/out"
