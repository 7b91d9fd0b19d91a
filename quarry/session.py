"""Session helpers: a local session for tests and tools, and the shared
scratch folder that jobs write their tables and streaming checkpoints to."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "quarry") -> SparkSession:
    """A local session configured like the cluster defaults the jobs expect."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("QUARRY_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting points at storage every executor can reach.  If it is
    unset, a local session gets a fresh temporary folder; on a cluster that is an
    error, since each machine would write to its own disk.
    """
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            base = None
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[.*\])?", master):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all machines of {master} share")
        base = tempfile.mkdtemp(prefix="quarry-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/quarry/{name}-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, table: str) -> str:
    """Path of one input table inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str):
    """Read one Parquet input table from a folder of tables."""
    return spark.read.parquet(table_path(folder, table))


def spread(df):
    """``df`` spread over at least as many partitions as the cluster has cores.

    Raw text tables are parsed with CPU-heavy expressions.  A large input
    already arrives in many splits and is returned unchanged (no shuffle); a
    small input stored as one file or row group would otherwise be parsed by a
    single task, so it is spread round-robin first.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of ``spark``.

    Plans that run Python on executors (grouped Pandas UDFs, ``mapInPandas``)
    call this first.  The package is zipped once per Spark context and added
    with ``addPyFile``, which distributes it to every executor.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="quarry-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "quarry"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
