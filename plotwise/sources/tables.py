"""Table access and the shared work folder.

Every job reads named Parquet tables from a folder it is given, and writes its
outputs (snapshots, quarantines, reports, link lists) under the shared folder
the cluster names in `spark.checkpoint.dir`. Each run takes a fresh
sub-folder, so a job never overwrites a path another job may be reading.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_CONF = "spark.checkpoint.dir"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table `name` in `tables_dir`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_if_present(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet files under `path`, or no rows when nothing was written there
    yet. Any other failure to read is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints.

    Taken from `spark.checkpoint.dir`, or from the folder set with
    `SparkContext.setCheckpointDir`. There is no default: a folder that only
    one machine sees would lose data on a cluster.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(f"start the session with {CHECKPOINT_CONF} set to a folder that all machines share")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the work root."""
    stamp = _dt.datetime.now().strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` as a new Parquet snapshot at `path` and return it read back.

    Reading the written files back cuts the lineage, so later steps do not
    recompute the job, and a lost executor only costs a re-read.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.parquet(path)
    return back.select(*df.columns)
