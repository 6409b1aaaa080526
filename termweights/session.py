"""Session settings and shared storage locations.

Jobs that must survive the loss of executors cut long lineages with
`DataFrame.checkpoint()` or write intermediate tables; both go to the shared
folder the cluster names in `spark.checkpoint.dir`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins by the
# sizes it measures (broadcasting small sides, splitting skewed partitions)
# and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply RECOMMENDED_CONF to a session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Taken from `spark.checkpoint.dir`, else from the SparkContext's
    checkpoint directory (set through `setCheckpointDir`), else a folder
    under the session's warehouse directory, which a cluster keeps on shared
    storage.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_termweights"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure `DataFrame.checkpoint()` has a directory; return it."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return spark.sparkContext.getCheckpointDir()


def job_dir(spark: SparkSession, job: str) -> str:
    """Stable folder for a job's outputs under the shared folder.

    Reruns of the same job use the same folder, so they replace its outputs.
    """
    return f"{shared_dir(spark)}/termweights/{job}"


_scratch: list[str] = []


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run's intermediates."""
    _scratch.append(f"{shared_dir(spark)}/termweights-scratch/{job}-{uuid.uuid4().hex}")
    return _scratch[-1]


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate table to a scratch folder and read it back.

    Later plans start from the files: nothing above is computed twice, and a
    lost executor costs no finished work.
    """
    folder = scratch_dir(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def remove_scratch(spark: SparkSession) -> int:
    """Delete the scratch folders that this process has made so far, and say how many there were.

    Call it once the results that were built on them have been written or
    collected; results not yet read can no longer be.
    """
    removed = 0
    while _scratch:
        files, folder = _file_system(spark, _scratch.pop())
        removed += files.delete(folder, True)
    return removed


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system it names."""
    files, hpath = _file_system(spark, path)
    return files.exists(hpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, in order; none if it doesn't exist."""
    files, hpath = _file_system(spark, path)
    return sorted(status.getPath().getName() for status in files.listStatus(hpath)) if files.exists(hpath) else []


def empty_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files of zero bytes directly in a folder."""
    files, hpath = _file_system(spark, path)
    return [status.getPath().getName() for status in files.listStatus(hpath) if not status.getLen() and status.isFile()]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, making the folder above the target."""
    files, hsource = _file_system(spark, source)
    _, htarget = _file_system(spark, target)
    files.mkdirs(htarget.getParent())
    if files.exists(htarget) or not files.rename(hsource, htarget):
        raise OSError(f"can't move {source} to {target}")
