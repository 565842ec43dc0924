"""Session settings and the shared output location of jobs that write tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.quire.outputDir"


def build_session(master: str = "local[*]", app: str = "quire",
                  shuffle_partitions: int = 8, extra: dict | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """A session with the settings every job assumes: UTC, ANSI, adaptive
    execution. ``driver_memory`` applies when this call starts the JVM (in
    local mode the driver JVM also runs the tasks)."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.driver.memory", driver_memory)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.ansi.enabled", "true")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (a single machine,
    as in tests), a fresh folder is made and registered; on a cluster an
    absent setting is an error, because a machine-local folder is not shared.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="quire-checkpoint-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, with its lineage cut."""
    folder, context = checkpoint_dir(df.sparkSession), df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return df.checkpoint()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their outputs (``spark.quire.outputDir``,
    else a ``quire-output`` folder inside the shared checkpoint folder)."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root
    base = checkpoint_dir(spark)
    return base.rstrip("/") + "/quire-output"


def new_output_location(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job``."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per SparkContext).

    Stages that run Python on executors (the ordered folds, streaming state)
    import ``quire`` there; the package is zipped and added with
    ``addPyFile``, which Spark copies to every executor.
    """
    sc = spark.sparkContext
    if getattr(sc, "_quire_shipped", False):
        return
    import shutil

    import quire
    package_dir = os.path.dirname(os.path.abspath(quire.__file__))
    staging = tempfile.mkdtemp(prefix="quire-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, "quire"), "zip",
                                  os.path.dirname(package_dir), "quire")
    sc.addPyFile(archive)
    sc._quire_shipped = True
