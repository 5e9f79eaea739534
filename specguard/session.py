"""Spark session settings for the jobs and the shared folder for saved artefacts."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import weakref
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: AQE (coalescing, skew-join splitting), zone-free
# time handling, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

STORE_CONF = "specguard.store.dir"

#: Spark deletes the shuffle files of a query as soon as it has ended.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


#: Folders that :func:`stored` wrote in this process, by the table that reads them.
_STORED: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def build_session(master: str | None = None, shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Session with the recommended settings; master and partitions left out stay as submitted."""
    b = SparkSession.builder.appName("specguard")
    if master is not None:
        b = b.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names (``spark.checkpoint.dir``).

    Only where Spark runs in one local process a fresh folder is made if none is configured.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return os.path.dirname(d.rstrip("/")) if os.path.basename(d.rstrip("/")).count("-") >= 4 else d
    conf = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if sc.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        conf = tempfile.mkdtemp(prefix="specguard-ckpt-")
    sc.setCheckpointDir(conf)
    return conf


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's FileSystem (local, HDFS or object stores)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def store_root(spark: SparkSession, data_dir: str) -> str:
    """Folder for saved features, scalers, models and the run registry of one data set.

    ``specguard.store.dir`` wins when set; otherwise a folder under the checkpoint root.
    The data folder's path is part of the name, so different data sets never share
    artefacts.
    """
    base = spark.conf.get(STORE_CONF, None) or os.path.join(checkpoint_root(spark), "specguard-store")
    tag = hashlib.sha1((data_dir if "://" in data_dir else os.path.abspath(data_dir)).encode()).hexdigest()[:12]
    return os.path.join(base, tag)


def files_of(spark: SparkSession, path: str) -> list[str]:
    """Path, size and modification time of each file of a table, sorted."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, names = fs.listFiles(p, True), []
    while found.hasNext():
        f = found.next()
        names.append(f"{f.getPath().toString()} {f.getLen()} {f.getModificationTime()}")
    return sorted(names)


def files_tag(spark: SparkSession, path: str) -> str:
    """Short name for the state of a table's files; another one once files are added or replaced."""
    return hashlib.sha1("\n".join(files_of(spark, path)).encode()).hexdigest()[:12]


def artefact_root(spark: SparkSession, data_dir: str) -> str:
    """Folder for what was learned from the order history as it is now.

    Its name depends on the history's files. Once lines are added or replaced, features are built anew in another
    folder, with models of their own, and those of the former history stay as they were."""
    return os.path.join(store_root(spark, data_dir), "learned", files_tag(spark, os.path.join(data_dir, "order_lines.parquet")))


def checkpointed(df):
    """Cut the lineage of a reused intermediate into the shared checkpoint folder (reliable
    checkpoint: it survives the loss of the executors that computed it)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write a large intermediate to the shared checkpoint folder as Parquet and read it back.

    It is computed once and takes far less room than a checkpoint's rows. Nothing needs the
    shuffle files behind it afterwards, so they go at once. A table that is stored already comes back as it is."""
    return df if df in _STORED else stored_in_parts([df])


def stored_in_parts(parts: Iterable[DataFrame]) -> DataFrame:
    """The rows of several tables with equal columns as one stored table.

    A part is asked for once the one before it is written and its shuffle files are gone."""
    name = f"stored-{uuid.uuid4().hex}"
    for part in parts:
        path = os.path.join(checkpoint_root(part.sparkSession), name)
        write_dropping_shuffles(part, path, "append")
    table = part.sparkSession.read.schema(part.schema).parquet(path)
    _STORED[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files behind tables that :func:`stored` returned, once nothing reads them any more.

    Other tables are left alone."""
    for table in tables:
        path = _STORED.pop(table, None)
        if path is not None:
            sc = table.sparkSession.sparkContext
            p = sc._jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(sc._jsc.hadoopConfiguration()).delete(p, True)


def write_dropping_shuffles(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table, by default replacing what is there, and delete the shuffle files behind it."""
    spark = df.sparkSession
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.mode(mode).parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
