"""Sinks: the partitioned Parquet lake, CSV exports, the raw archive and JSON summaries.

Every sink is idempotent: rewriting the same input leaves the store as it
was.  Readings are overwritten per partition (dynamic partition overwrite),
the raw archive and target writes append only what is not stored yet (an
anti-join on the stored keys), so a rerun or a retried task never doubles
rows.  Output roots are arguments; jobs that need a default take the shared
folder the session names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

READING_PARTITIONS = ["region", "station", "year", "month"]


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: ``spark.checkpoint.dir`` of the session.

    Only a local session without one gets a fresh scratch folder (and it is
    set as the checkpoint folder too); a cluster session must name one.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="gridsettle-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job under the shared root."""
    return os.path.join(shared_root(spark), "gridsettle-runs", job, uuid.uuid4().hex)


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a new folder of the shared root and read back.

    What follows can then read it several times without computing it again,
    and a lost executor costs no more than the files it was reading.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_outputs(df: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Stores the rows of ``df`` in one pass, by their boolean ``accepted``; returns (accepted, rejected) as stored."""
    df.write.mode("overwrite").partitionBy("accepted").parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored.filter("accepted").drop("accepted"), stored.filter("not accepted").drop("accepted")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def write_partitioned(df: DataFrame, path: str, partitions: list[str] = READING_PARTITIONS) -> None:
    """Overwrite only the partitions present in ``df``; other partitions stay as they are.

    Rows are rebalanced on the partition columns first: each task writes few
    folders, and adaptive execution splits a hot partition (one station
    holding a large share of the readings) over several tasks and files.
    """
    (
        df.hint("rebalance", *partitions)
        .sortWithinPartitions(*partitions)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def replace_region(readings: DataFrame, path: str, region: str) -> None:
    """Replace all stored readings of one region, partitioned by station, year and month; other regions stay."""
    keys = READING_PARTITIONS[1:]
    readings.hint("rebalance", *keys).sortWithinPartitions(*keys).write.mode("overwrite").partitionBy(*keys).parquet(
        os.path.join(path, f"region={region}"))


def partition_counts(spark: SparkSession, path: str, keys: DataFrame, partitions: list[str] = READING_PARTITIONS) -> DataFrame:
    """Rows stored in each partition named by ``keys`` (NULL partition values included)."""
    stored = spark.read.parquet(path)
    cond = None
    for p in partitions:
        c = stored[p].eqNullSafe(keys[p])
        cond = c if cond is None else cond & c
    hit = stored.join(keys, cond, "left_semi")
    return hit.groupBy(*partitions).agg(F.count(F.lit(1)).alias("rows"))


def write_station_csv(df: DataFrame, path: str) -> None:
    """One CSV folder per station, header line first; complex columns as JSON text."""
    out = df
    for f in df.schema.fields:
        if f.dataType.typeName() in ("map", "array", "struct"):
            out = out.withColumn(f.name, F.to_json(F.col(f.name)))
    out.hint("rebalance", "station").write.mode("overwrite").option("header", True).partitionBy("station").csv(path)


def flag_new(df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """``df``, which must hold each key once, with a ``written`` flag on the rows whose keys are not stored at ``path`` yet.

    The flags are cut from their lineage into the shared checkpoint folder, so
    they stay the same when the stored keys change.
    """
    spark = df.sparkSession
    if _exists(spark, path):
        stored = spark.read.parquet(path).select(*keys).distinct().withColumn("_stored", F.lit(True))
        cond = None
        for k in keys:
            c = df[k].eqNullSafe(stored[k])
            cond = c if cond is None else cond & c
        flagged = df.join(stored, cond, "left").select(df["*"], F.col("_stored").isNull().alias("written"))
    else:
        flagged = df.withColumn("written", F.lit(True))
    shared_root(spark)
    return flagged.checkpoint(eager=True)


def append_new(df: DataFrame, path: str, keys: list[str], partitions: list[str] | None = None) -> DataFrame:
    """Append the rows of ``df`` whose keys are not stored yet; returns ``df`` with a ``written`` flag.

    ``df`` must hold each key once.  The stored keys are read back and
    anti-joined, so the same input appended twice is stored once.
    """
    flagged = flag_new(df, path, keys)
    w = flagged.filter("written").drop("written").write.mode("append")
    if partitions:
        w = w.partitionBy(*partitions)
    w.parquet(path)
    return flagged


def write_json_lines(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").json(path)
