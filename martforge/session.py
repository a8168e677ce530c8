"""Session settings and the folders a run writes to.

Nothing here starts a server. Folders come from the session: lineage is cut in
``spark.checkpoint.dir`` and published tables go under
``martforge.warehouse.root`` (default: ``spark.sql.warehouse.dir``/martforge).
A cluster whose session names neither gets its tables beside the checkpoints,
in the one folder known to be shared.
Only when no checkpoint folder is set and Spark runs in local mode does the
library pick a fresh temporary one, as tests do.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Keeps the outputs of applications that run at the same time apart.
_PROCESS = uuid.uuid4().hex[:12]

WAREHOUSE_ROOT_CONF = "martforge.warehouse.root"
DATABASE_CONF = "martforge.database"
DEFAULT_DATABASE = "sales_dw"


def use_utc(spark: SparkSession) -> None:
    """Timestamps in the shop data are UTC wall-clock times."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for cutting lineage, as the session names it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martforge-ckpt-"))
    return sc.getCheckpointDir()


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of results no longer in use, which it
    does when its driver collects garbage. Loops call it once a round."""
    spark.sparkContext._jvm.System.gc()


def staging_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run's intermediate data."""
    return f"{checkpoint_root(spark).rstrip('/')}/martforge-{label}-{uuid.uuid4().hex[:12]}"


def warehouse_root(spark: SparkSession) -> str:
    root = spark.conf.get(WAREHOUSE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    unset = folder.removeprefix("file:") == os.path.join(os.getcwd(), "spark-warehouse")
    if unset and spark.sparkContext.master.partition("[")[0] != "local":
        # Spark's default is a folder of the driver's machine.
        folder = checkpoint_root(spark).rstrip("/")
    return f"{folder}/martforge"


def database_name(spark: SparkSession) -> str:
    return spark.conf.get(DATABASE_CONF, None) or DEFAULT_DATABASE


def run_root(spark: SparkSession, source_dir: str, as_of: str) -> str:
    """Where this process publishes runs over one input folder and clock.
    Another process over the same input gets another folder."""
    key = hashlib.sha1(f"{os.path.abspath(source_dir) if '://' not in source_dir else source_dir}|{as_of}".encode()).hexdigest()[:12]
    return f"{warehouse_root(spark)}/run-{key}-{_PROCESS}"


def output_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the warehouse root for one job's output."""
    return f"{warehouse_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder."""
    fs, p = hadoop_fs(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory())


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, p = hadoop_fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    fs, p = hadoop_fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode()))
    out.close()
