"""Lake layers: where the jobs read and write, and the shared work folder.

A data root holds three layers, each a folder of tables:

* ``raw/``      flight files as delivered,
* ``clean/``    cleaned and labelled flights,
* ``curated/``  reports, risk profiles and predictions.

Tables are Parquet by default, which keeps every value exactly (spaces,
``NA`` codes, NULL versus empty text) and lets scans prune columns and push
filters down. CSV stays available for systems that need it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import types as T

RAW, CLEAN, CURATED = "raw", "clean", "curated"

# How CSV layers spell NULL; an empty field is the empty string.
CSV_NULL = "\\N"


def layer_path(root: str, layer: str, name: str) -> str:
    """Folder of table ``name`` in ``layer`` under ``root`` (any Hadoop URI)."""
    return f"{root.rstrip('/')}/{layer}/{name}"


def table_writer(df: DataFrame, fmt: str = "parquet") -> DataFrameWriter:
    """A writer that replaces what is there and keeps every value, in CSV too."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        # No trimming; NULL is written as a marker, so it stays distinct from "".
        writer = (
            writer.option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", CSV_NULL)
            .option("emptyValue", '""')
        )
    return writer


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` with ``df``.

    Nothing of an earlier run remains. The old files go before the new ones are written, so a write
    that fails leaves neither.
    """
    writer = table_writer(df, fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | str | None = None, fmt: str = "parquet") -> DataFrame:
    """Read every part file of the table at ``path``, with a declared schema when given."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = (
            reader.option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", CSV_NULL)
            .option("inferSchema", schema is None)
        )
    return reader.load(path)


def write_layer(df: DataFrame, root: str, layer: str, name: str, fmt: str = "parquet") -> str:
    """Replace table ``name`` of ``layer`` under ``root``; returns its path."""
    path = layer_path(root, layer, name)
    write_table(df, path, fmt)
    return path


def read_layer(
    spark: SparkSession, root: str, layer: str, name: str, schema: T.StructType | str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Read table ``name`` of ``layer`` under ``root``: the whole folder, every part file."""
    return read_table(spark, layer_path(root, layer, name), schema, fmt)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, ``spark.checkpoint.dir``.

    When the setting is missing on a local master (a laptop, a test), a fresh
    temporary folder is made and set as the checkpoint folder. On a cluster a
    missing setting is an error: a machine-local folder would not survive the
    loss of that machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="tarmac-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_root(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared work folder for one run's outputs."""
    return f"{shared_dir(spark)}/tarmac/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared work folder and read it back.

    Cuts the lineage like ``checkpoint()`` but computes the input only once,
    stores it column-wise, and the copy survives the loss of any executor.
    Meant for small results that later steps read several times.
    """
    spark = df.sparkSession
    path = scratch_root(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
