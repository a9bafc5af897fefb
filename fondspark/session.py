"""Session helpers: a tuned local session and the shared work folder.

Jobs that write (backups, snapshots, sheets, checkpoints) put their files under
the folder named by ``spark.checkpoint.dir``.  On a cluster that setting names
shared storage; it is read from the session and never replaced.  Only a local
session without the setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    app_name: str = "fondspark",
    master: str | None = None,
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
    driver_memory: str = "8g",
) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    ``driver_memory`` only takes effect when this call starts the JVM (local
    runs); on a cluster it comes from the submit configuration.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.driver.memory": driver_memory,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` when the session names one.  A local session
    without it gets a fresh private folder; a cluster session without it is an
    error, because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(_CHECKPOINT_KEY, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "checkpoints and job outputs survive the loss of an executor"
        )
    folder = tempfile.mkdtemp(prefix="fondspark-")
    sc.setCheckpointDir(folder)
    spark.conf.set(_CHECKPOINT_KEY, folder)
    return folder


def new_output_dir(spark: SparkSession, kind: str) -> str:
    """A fresh, unique folder under the work folder for one job's outputs."""
    base = work_dir(spark)
    return f"{base}/{kind}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the filesystem Spark writes to."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or sidecar) through Hadoop's filesystem."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small text file unless one of that name exists; of several writers, one succeeds.

    The text is moved into place whole, which HDFS does in one step.  A store without such a move, like most object
    stores, gives no such promise.
    """
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    draft = f"{path}.{uuid.uuid4().hex[:12]}.tmp"
    write_text_file(spark, draft, text)
    source, target = jvm.org.apache.hadoop.fs.Path(draft), jvm.org.apache.hadoop.fs.Path(path)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(source.getFileSystem(conf).getUri(), conf)
    keep = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs.Options, "Rename"), 0)
    try:
        files.rename(source, target, keep)
    except Py4JJavaError as error:
        if "AlreadyExists" not in error.java_exception.getClass().getName():
            raise
        files.delete(source, False)
        return False
    return True


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder, in order; none if it doesn't exist."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath)) if fs.exists(hpath) else []


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file written by :func:`write_text_file`, or None.

    It is opened directly, since Spark's readers skip names that start with an underscore.
    """
    if not path_exists(spark, path):
        return None
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(spark._jsc.hadoopConfiguration()).open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
