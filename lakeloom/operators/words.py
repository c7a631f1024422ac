"""Word counts over a table of text lines.

Tokens are produced by ``explode`` of a JVM-side split; counting is a
partial/final aggregate, so very frequent words are combined on every task
before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.functions.text import STRIP_CHARS, normalized_tokens, raw_tokens


def tokens(lines: DataFrame, normalized: bool = True, col: str = "line", strip_chars: str = STRIP_CHARS) -> DataFrame:
    """One row per token of every line (normalised or raw)."""
    arr = normalized_tokens(col, strip_chars) if normalized else raw_tokens(col)
    return lines.select(F.explode(arr).alias("word"))


def word_count_raw(lines: DataFrame, col: str = "line") -> DataFrame:
    """Raw token counts in ascending byte order of the word."""
    return tokens(lines, False, col).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")).orderBy("word")


def word_count(lines: DataFrame, col: str = "line", strip_chars: str = STRIP_CHARS) -> DataFrame:
    """Normalised word counts, most frequent first (ties by word)."""
    return (
        tokens(lines, True, col, strip_chars)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .orderBy(F.desc("occurrences"), "word")
    )


def word_index(lines: DataFrame) -> DataFrame:
    """Per normalised word and file: how often it occurs, and the numbers of the lines that hold it."""
    found = lines.select("file_name", "line_no", F.explode(normalized_tokens("line")).alias("word"))
    return found.groupBy("word", "file_name").agg(
        F.count(F.lit(1)).alias("occurrences"), F.sort_array(F.collect_set("line_no")).alias("line_nos")
    )


def look_up_word(index: DataFrame, word: str) -> DataFrame:
    """The rows of a stored ``word_index`` for one normalised word; the scan skips the parts that cannot hold it."""
    return index.where(F.col("word") == word)


def top_words(counts: DataFrame, n: int = 30) -> DataFrame:
    """The n most frequent words with rank 1..n (ties by word, code-point order)."""
    order = [F.desc("occurrences"), F.asc("word")]
    # Only the n words that are left get numbered in one task.
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "occurrences")


def compare_counts(raw: DataFrame, normalized: DataFrame) -> DataFrame:
    """Words whose counts differ between two word counts (0 when absent on a side)."""
    r = raw.select("word", F.col("occurrences").alias("raw_count"))
    n = normalized.select("word", F.col("occurrences").alias("normalized_count"))
    j = r.join(n, "word", "full_outer").select(
        "word",
        F.coalesce("raw_count", F.lit(0)).cast("long").alias("raw_count"),
        F.coalesce("normalized_count", F.lit(0)).cast("long").alias("normalized_count"),
    )
    return j.where(F.col("raw_count") != F.col("normalized_count")).withColumn(
        "difference", F.col("normalized_count") - F.col("raw_count")
    )


def approx_top_words(
    lines: DataFrame, report_share: float = 0.001, drop_share: float = 0.0005, max_error_share: float = 0.0001,
    col: str = "line",
) -> DataFrame:
    """Frequent normalised words from one bounded-memory pass.

    Fewer than ``1 / drop_share`` words can reach that share, so asking for so many
    loses none.  The sketch errs by at most 3.5 parts in the items it tracks, which
    are enough for half of ``max_error_share``.  A word is reported when its estimate
    reaches the midpoint of the two shares, so every word at ``report_share`` or more
    is reported and none below ``drop_share``.
    """
    most, tracked = math.ceil(1 / drop_share), math.ceil(7 / max_error_share)
    found = tokens(lines, True, col).agg(F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(word, {most}, {tracked})").alias("top"))
    cut = (report_share + drop_share) / 2.0
    top = found.select("total", F.explode("top").alias("word")).where(F.col("word.count") >= F.col("total") * F.lit(cut))
    return top.select(F.col("word.item").alias("word"), F.col("word.count").cast("double").alias("est_occurrences"))
