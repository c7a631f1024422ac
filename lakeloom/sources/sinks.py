"""Writers and readers for the library's outputs: Parquet, CSV exports and dataset swaps.

Paths are any Hadoop URI.  File-system steps (rename, exists) go through the
session's Hadoop FileSystem so they work the same on local disk and shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write a dataset, overwriting by default."""
    df.write.mode(mode).parquet(path)
    return path


def read_parquet(spark: SparkSession, path: str, columns=None, where=None) -> DataFrame:
    """Full, pruned or filtered Parquet scan; the projection and filter reach the reader."""
    df = spark.read.parquet(path)
    if where is not None:
        df = df.where(where)
    if columns:
        df = df.select(*columns)
    return df


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """CSV export with a header line; overwrites by default."""
    # Text is exported exactly: no trimming of leading or trailing spaces.
    (df.write.mode(mode).option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """CSV with a header; an explicit schema skips the inference pass."""
    reader = (spark.read.option("header", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


# ----------------------------------------------------------------------- file system


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a path on its file system; fails loudly when the rename does not happen."""
    fs, jsrc = _fs(spark, src)
    _, jdst = _fs(spark, dst)
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not rename {src} to {dst}")


def mkdirs(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents."""
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a path this process created in the same run (never call it on caller paths)."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories directly under ``path``."""
    fs, jpath = _fs(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(path, bytes) of the data files under ``path``, recursively (hidden files skipped)."""
    fs, jpath = _fs(spark, path)
    out = []
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if name.startswith("_") or name.startswith("."):
            continue
        out.append((st.getPath().toString(), int(st.getLen())))
    return out


def rewrite_dataset(spark: SparkSession, path: str, transform) -> str:
    """Rewrite a plain Parquet dataset through ``transform`` without ever losing it.

    Spark cannot overwrite a path it is reading, so the new version is written to
    a sibling path first.  Only then is the old dataset moved aside and the new
    one moved into place; the old one is kept at the returned backup path.  A
    failure before the swap leaves the original untouched.
    """
    token = uuid.uuid4().hex[:12]
    staged = f"{path.rstrip('/')}.rewrite-{token}"
    backup = f"{path.rstrip('/')}.previous-{token}"
    transform(spark.read.parquet(path)).write.mode("error").parquet(staged)
    rename(spark, path, backup)
    try:
        rename(spark, staged, path)
    except Exception:
        rename(spark, backup, path)
        raise
    return backup
