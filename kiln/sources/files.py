"""File sources and sinks: CSV in and out, written tables, nested JSON documents."""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.session import new_work_dir


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    header: bool = True,
    multiline: bool = False,
) -> DataFrame:
    """Scan CSV with a declared schema.

    ``multiline`` reads quoted fields that hold newlines, with doubled quotes
    as the escape. Without a header, columns are named by position from
    ``schema``.
    """
    reader = spark.read.schema(schema).option("header", header).option("mode", "PERMISSIVE")
    if multiline:
        reader = reader.option("multiLine", True).option("quote", '"').option("escape", '"')
    return reader.csv(path)


def stream_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = False, files_per_batch: int | None = None) -> DataFrame:
    """Reads a folder of CSV files as a stream with a declared schema (columns named by position)."""
    reader = spark.readStream.schema(schema).option("header", header)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, header: bool = True, single_file: bool = False) -> str:
    """Write CSV to the folder ``path``, replacing what is there. The sort of ``df`` is kept.

    With ``single_file`` the folder holds one file for hand-off. Its rows are
    still sorted and written in parallel; only the finished parts are then
    copied one after the other, a few megabytes at a time.
    """
    df.write.mode("overwrite").option("header", header and not single_file).option("quote", '"').option("escape", '"').csv(path)
    if single_file:
        _join_parts(df.sparkSession, path, df.columns if header else [])
    return path


def _join_parts(spark: SparkSession, path: str, header: list[str]) -> None:
    """Turns the part files just written to ``path`` into one, under the names in ``header``."""
    hadoop, conf = spark._jvm.org.apache.hadoop, spark._jsc.hadoopConfiguration()
    folder = hadoop.fs.Path(path)
    files = folder.getFileSystem(conf)
    parts = sorted((f.getPath() for f in files.listStatus(folder) if f.getPath().getName().startswith("part-")), key=lambda p: p.getName())
    joined = hadoop.fs.Path(folder, "_joined")  # readers skip names that start with an underscore
    out = files.create(joined, True)
    try:
        if header:
            line = io.StringIO()
            csv.writer(line, lineterminator="\n").writerow(header)
            out.write(bytearray(line.getvalue().encode()))
        for part in parts:
            rows = files.open(part)
            try:
                hadoop.io.IOUtils.copyBytes(rows, out, 4 << 20, False)
            finally:
                rows.close()
    finally:
        out.close()
    for part in parts:
        files.delete(part, False)
    files.rename(joined, hadoop.fs.Path(folder, "part-00000.csv"))


def write_table(spark: SparkSession, df: DataFrame, purpose: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet under a fresh folder of the shared root and read it back.

    The returned frame's lineage starts at the written files, so later work
    never recomputes ``df`` and survives lost executors.
    """
    path = new_work_dir(spark, purpose)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def read_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One nested JSON document per file, with ``file_name`` taken from the file path."""
    return (
        spark.read.schema(schema)
        .option("multiLine", True)
        .json(path)
        .select(F.col("_metadata.file_name").alias("file_name"), "*")
    )
