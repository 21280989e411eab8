"""Content changes as a stream of files, and whether files that a stream has read were replaced since."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from coursesweep.session import file_system
from coursesweep.sources.schemas import SCHEMAS


def source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is; a single file as a
    glob that matches exactly that file (the source lists folders or globs)."""
    fs, place = file_system(spark, path)
    if fs.exists(place) and fs.getFileStatus(place).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def _outdated(spark: SparkSession, state_dir: str, whole: bool) -> bool:
    """Whether a file that the stream has read was changed since or, with ``whole``, is gone."""
    log = f"{state_dir}/checkpoint/sources/0"
    fs, place = file_system(spark, log)
    if not fs.exists(place):
        return False
    jvm = spark.sparkContext._jvm
    for row in spark.read.text(log).where("value like '{%'").distinct().toLocalIterator():
        entry = json.loads(row["value"])
        file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(entry["path"]))
        fs = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(file):
            if whole:
                return True
        elif fs.getFileStatus(file).getModificationTime() != entry["timestamp"]:
            return True
    return False


def state_folder(spark: SparkSession, state_dir: str, whole: bool) -> str:
    """The folder of the stream's last start, or a new one below ``state_dir`` if its input is outdated."""
    folder, starts = state_dir, 1
    while True:
        following = f"{state_dir}/start={starts + 1}"
        fs, place = file_system(spark, following)
        if not fs.exists(place):
            return following if _outdated(spark, folder, whole) else folder
        folder, starts = following, starts + 1


def take_in_changes(
    spark: SparkSession, path: str, state_dir: str, files_per_batch: int, take: Callable[[DataFrame], object]
) -> None:
    """Hands every change file now available under ``path``, and not handed over before, to ``take``.

    A batch that was cut off is handed over again, so taking it in twice must change nothing.
    """
    changes = (
        spark.readStream.schema(SCHEMAS["course_contents"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_path(spark, path))
    )
    query = (
        changes.writeStream.foreachBatch(lambda batch, _: take(batch) and None)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
