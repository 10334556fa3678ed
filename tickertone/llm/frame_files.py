"""Read and write binary files of self-contained frames using Spark's built-in file sources.

Using Spark's writer provides its commit guarantees on any file system: only one attempt of each task is
committed, and a failed job leaves no partial files.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PART_NAME = re.compile(r"part-(\d+)-.*c(\d+)\.txt")


def write_frames(
    frames: DataFrame, path: str, name_pattern: str, frames_per_file: int
) -> None:
    """Write the binary ``frame`` column to files in the new directory ``path``, preserving row order.

    Every frame must end in a zero byte, which the text writer supplies as its line separator. Part files are then
    renamed by formatting ``name_pattern`` with their zero-based index.
    """
    body = F.substring("frame", F.lit(1), F.length("frame") - 1).cast("string")
    frames.select(body).write.option("maxRecordsPerFile", frames_per_file).text(
        path, "none", lineSep="\0"
    )
    spark = frames.sparkSession
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    output_dir = hadoop_path(path)
    fs = output_dir.getFileSystem(spark._jsc.hadoopConfiguration())
    parts = filter(
        None,
        (
            _PART_NAME.fullmatch(status.getPath().getName())
            for status in fs.listStatus(output_dir)
        ),
    )
    for index, part in enumerate(
        sorted(parts, key=lambda part: (int(part[1]), int(part[2])))
    ):
        if not fs.rename(
            hadoop_path(output_dir, part[0]),
            hadoop_path(output_dir, name_pattern.format(index)),
        ):
            raise OSError(f"Could not give {part[0]} in {path} its final name")


def read_files(spark: SparkSession, path: str, name_glob: str) -> DataFrame:
    """Read the ``path`` and ``content`` of non-empty files matching ``name_glob``."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", name_glob)
        .load(path)
        .select("path", "content")
    )
