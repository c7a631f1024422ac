"""Phrase search over lines of text with a stored index of word positions.

The index has a row for each word of a line, with its place in the line.  It is stored in
segments, each in word order, so a search reads only the parts of them with the phrase's
words.  A segment indexes a limited amount of text, so that a task can sort it in memory
however large the corpus is.  The lines themselves are stored in groups of files; only
groups with a match are read.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.text import normalized_tokens
from lakeloom.operators.joins import broadcast_if_small

FILE_GROUPS = 64
#: Characters of text in a segment of the index: some 500,000 words, which a task sorts in less than 100 MB.
SEGMENT_CHARS = 2_500_000


def _file_group() -> Column:
    return F.pmod(F.xxhash64("file_name"), F.lit(FILE_GROUPS)).cast("int")


def store_positions(lines: DataFrame, path: str) -> None:
    """Write the index of ``lines`` and the lines themselves below ``path``."""
    text = Observation()
    stored = lines.select("file_name", "line_no", "line", _file_group().alias("file_group"))
    stored.observe(text, F.sum(F.length("line")).alias("chars")).write.partitionBy("file_group").parquet(path + "/lines")
    segments = max(1, math.ceil((text.get.get("chars") or 0) / SEGMENT_CHARS))
    dealt = lines.select("file_name", "line_no", "line").repartition(segments, "file_name", "line_no")
    words = dealt.select("file_name", "line_no", F.posexplode(normalized_tokens("line")).alias("place", "word"))
    words.sortWithinPartitions("word", "file_name").write.parquet(path + "/index")


def phrase_lines(spark: SparkSession, path: str, phrase: str) -> DataFrame:
    """(file_name, line_no, occurrences) of the lines in which the words of ``phrase`` follow each other directly."""
    words = spark.range(1).select(normalized_tokens(F.lit(phrase)).alias("words")).first()["words"]
    if not words:
        raise ValueError(f"no words in the phrase {phrase!r}")
    places: dict[str, list[int]] = {}
    for place, word in enumerate(words):
        places.setdefault(word, []).append(place)
    listed = spark.read.parquet(path + "/index").where(F.col("word").isin(list(places)))
    lists = [F.collect_list(F.when(F.col("word") == word, F.col("place"))).alias(f"places_{at[0]}") for word, at in places.items()]
    # Where the phrase would have to start for each of its words; it does where all of them agree.
    shifted = lambda first, place: F.transform(f"places_{first}", lambda x: x - F.lit(place))
    starts = reduce(F.array_intersect, [shifted(at[0], place) for at in places.values() for place in at])
    found = listed.groupBy("file_name", "line_no").agg(*lists).select("file_name", "line_no", F.size(starts).cast("bigint").alias("occurrences"))
    return found.where("occurrences > 0")


def find_phrase(spark: SparkSession, path: str, phrase: str) -> DataFrame:
    """The lines that hold ``phrase``, with the number of words at which it starts."""
    found = phrase_lines(spark, path, phrase).withColumn("file_group", _file_group())
    lines = spark.read.parquet(path + "/lines")
    return lines.join(broadcast_if_small(found), ["file_group", "file_name", "line_no"]).select("file_name", "line_no", "occurrences", "line")
