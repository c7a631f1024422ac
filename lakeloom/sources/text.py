"""Text corpora and word-count files.

* ``read_text_lines`` reads a directory of text files as (file_name, line).
* ``write_counts_text`` / ``read_counts_text`` write and read ``word<TAB>count``
  part files.  A word may hold quotes and commas, so the files are not CSV: each
  line is split at its last tab.
* ``stage_lines`` loads the lines of files matching a glob into a table,
  replacing any earlier load, so reruns never duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """One row per line of every (matching) file under ``path``, tagged with its file name."""
    reader = spark.read.format("text")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(path)
    return df.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def write_counts_text(counts: DataFrame, path: str, mode: str = "error", word: str = "word", count: str = "occurrences") -> str:
    """Part files of ``word<TAB>count`` lines; by default fails if ``path`` exists."""
    counts.select(F.concat_ws("\t", F.col(word), F.col(count).cast("string")).alias("value")).write.mode(mode).text(path)
    return path


def read_counts_text(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word<TAB>count`` part files back losslessly: the word is everything before the last tab."""
    lines = spark.read.text(path)
    count_text = F.substring_index(F.col("value"), "\t", -1)
    word = F.expr("substring(value, 1, length(value) - length(substring_index(value, '\t', -1)) - 1)")
    return lines.select(word.alias("word"), count_text.cast("long").alias("occurrences"))


def glob_to_regex(pattern: str) -> str:
    """Anchored Java regex for a shell glob (``*``, ``?`` and ``[...]`` classes)."""
    out, i = [], 0
    while i < len(pattern):
        c = pattern[i]
        if c == "*":
            out.append(".*")
        elif c == "?":
            out.append(".")
        elif c == "[":
            j = pattern.find("]", i + 1)
            if j == -1:
                out.append(r"\[")
            else:
                body = pattern[i + 1 : j].replace("\\", "\\\\")
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body + "]")
                i = j
        else:
            out.append("\\Q" + c + "\\E" if not c.isalnum() else c)
        i += 1
    return "(?s)^" + "".join(out) + "$"


def stage_lines(lines: DataFrame, dest: str, pattern: str = "*.txt") -> str:
    """Write the lines of files whose name matches ``pattern`` to ``dest``, replacing earlier loads."""
    staged = lines.where(F.col("file_name").rlike(glob_to_regex(pattern))).select("file_name", "line_no", "line")
    staged.write.mode("overwrite").parquet(dest)
    return dest


def corpus_stats(lines: DataFrame) -> DataFrame:
    """Per file: line count and size in bytes if stored as UTF-8 with one line feed per line."""
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("line") + F.lit(1)).cast("long").alias("bytes"),
    )


def stage_text_files(spark: SparkSession, src: str, dest: str, glob: str = "*.txt") -> str:
    """Load the lines of the text files under ``src`` matching ``glob`` into a Parquet table of
    (file_name, line), replacing any earlier load."""
    read_text_lines(spark, src, glob).write.mode("overwrite").parquet(dest)
    return dest


def file_stats(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Bytes (from the file listing, contents not read) and line count of each text file under ``path``."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    listing = reader.load(path).select(
        F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"), F.col("length").alias("bytes")
    )
    lines = read_text_lines(spark, path, glob).groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    return listing.join(lines, "file_name", "left").select(
        "file_name", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), "bytes"
    )
