"""Reading the input tables with declared schemas.

Each table is a Parquet file or folder named ``<name>.parquet`` under a
tables folder.  Schemas are declared, never inferred, so a change upstream
fails loudly instead of silently retyping a column.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seismiq.schema import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """A batch read of one table with its declared schema."""
    schema = schema or TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def hadoop_path(spark: SparkSession, path: str):
    """The file system of a path, and the path, as Hadoop's objects."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      schema: StructType | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of one table: new files in its folder become micro-batches.

    A table stored as a single file is read through its parent folder with a
    file-name filter, since a file stream watches folders.
    """
    schema = schema or TABLE_SCHEMAS[name]
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def input_tag(*parts: str) -> str:
    """A short stable tag for an input, to give each input its own checkpoint."""
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]
