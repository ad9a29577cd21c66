"""Session-level helpers: the shared work folder and what jobs keep there."""

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a cluster this setting must name storage that every executor reaches.
    Only a local session without the setting gets a fresh temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="dealbook-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder that no earlier run used, under the shared work folder."""
    path = f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def checkpointed(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared work folder."""
    folder = work_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def table_exists(spark: SparkSession, path: str) -> bool:
    """False only where nothing is at the path; a damaged table raises."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def stored(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """df written to a new folder under the shared work folder and read back:
    computed once, however many later steps read it, and safe from lost
    executors."""
    path = new_run_dir(spark, job) + "/table"
    df.write.parquet(path)
    return spark.read.parquet(path)
