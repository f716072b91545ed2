"""Streams whose results are derived from what each micro-batch leaves behind.

Every batch writes its own folder, which a replay overwrites, so a restart from the checkpoint neither loses nor repeats rows. No
operator state is kept that late rows could miss.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..session import is_local_fs, job_dir, local_path, path_exists


def state_folder(spark: SparkSession, job: str, source: str, output_dir: str | None) -> str:
    """The job's folder for this source, so that two sources never share a checkpoint."""
    return job_dir(spark, f"{job}/{hashlib.sha1(source.encode()).hexdigest()[:10]}", output_dir)


def start_epochs(spark: SparkSession, source: str, schema, state_dir: str, reduce_batch: Callable[[DataFrame], DataFrame],
                 files_per_trigger: int | None = None, available_now: bool = True):
    """Start a stream over a Parquet table that writes ``reduce_batch`` of every micro-batch; returns the ``StreamingQuery``."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_local_fs(source) and os.path.isfile(local_path(source)):
        # A single-file table: watch its folder, admitting only that file.
        folder, name = os.path.split(local_path(source).rstrip("/"))
        stream = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        stream = reader.parquet(source)

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        reduce_batch(batch).write.mode("overwrite").parquet(f"{state_dir}/epochs/epoch={epoch_id}")

    writer = stream.writeStream.option("checkpointLocation", f"{state_dir}/_checkpoint").foreachBatch(write_epoch)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_epochs(spark: SparkSession, state_dir: str, schema: str) -> DataFrame:
    """What all micro-batches so far have written."""
    path = f"{state_dir}/epochs"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
