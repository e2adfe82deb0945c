"""Hadoop file system helpers and shared scratch storage that survives executor loss."""

from __future__ import annotations

import logging
import tempfile
import uuid
from contextlib import closing
from itertools import accumulate
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Spark writes this file last, so its presence means the write completed.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Object stores support atomic writes but not atomic renames.
_OBJECT_STORE_SCHEMES = ("s3", "s3a", "gs", "oss")

log = logging.getLogger(__name__)


def get_shared_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session, where every task shares one disk, may leave the setting out.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="epitally-"))
    return sc.getCheckpointDir()


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory and return the result."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_root(frame.sparkSession))
    return frame.checkpoint()


def materialize_to_parquet(
    frame: DataFrame, job_name: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``frame`` to a new Parquet table and read it back.

    Downstream steps get scan pruning and accurate size statistics. A checkpoint only inherits a
    size estimate, which iterative joins multiply by itself until it has millions of digits.
    """
    spark = frame.sparkSession
    folder = resolve_output_dir(spark, out_dir, job_name)
    frame.write.parquet(folder, compression="zstd")
    return spark.read.schema(frame.schema).parquet(folder)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of unused shuffle files instead of waiting up to 30 minutes.

    Spark only detects that a shuffle is unused after a garbage collection on the driver.
    """
    spark._jvm.System.gc()


def resolve_output_dir(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return ``out_dir`` if given, otherwise a unique path for the job in the shared directory."""
    if out_dir:
        return str(out_dir).rstrip("/")
    folder = f"{get_shared_root(spark).rstrip('/')}/{job_name}-{uuid.uuid4().hex}"
    log.info("%s writes to %s", job_name, folder)
    return folder


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute path that includes the file system scheme."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a file."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path) and file_system.getFileStatus(path).isFile()


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def input_size_exceeds(frame: DataFrame, max_bytes: int) -> bool:
    """Return whether the input files of ``frame`` total more than ``max_bytes``."""
    sizes = (
        get_size_bytes(frame.sparkSession, unquote(file)) for file in frame.inputFiles()
    )
    return any(total > max_bytes for total in accumulate(sizes))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a Spark write to ``folder`` completed successfully."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def touch(spark: SparkSession, file: str) -> None:
    """Create an empty file and its parent directories. Fails if the file exists."""
    file_system, path = _get_fs_and_path(spark, file)
    file_system.create(path, False).close()


def read_text(spark: SparkSession, file: str) -> str | None:
    """Return the contents of a small UTF-8 file, or None if it does not exist."""
    file_system, path = _get_fs_and_path(spark, file)
    if not file_system.exists(path):
        return None
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def write_text_atomically(spark: SparkSession, file: str, text: str) -> None:
    """Write a small file atomically, so readers never see a partial write."""
    file_system, path = _get_fs_and_path(spark, file)
    scheme = file_system.getUri().getScheme()
    hadoop = spark._jvm.org.apache.hadoop.fs
    if scheme == "file":
        # Skip the checksum sidecar, which cannot be replaced atomically together with the file.
        file_system = file_system.getRawFileSystem()
    write_path = (
        path
        if scheme in _OBJECT_STORE_SCHEMES
        else path.suffix(f".{uuid.uuid4().hex}.draft")
    )
    with closing(file_system.create(write_path, True)) as stream:
        stream.write(text.encode())
    if write_path is not path and not file_system.rename(write_path, path):
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        file_context.rename(write_path, path, options)


def _get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
