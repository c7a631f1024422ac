"""Similar texts across two tables, found without comparing all pairs.

Texts are sets of three-letter pieces.  If two sets agree to a given share, they also
share a piece among the few rarest ones of each, so only texts that meet there are
compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.text import UNICODE_SEPARATORS
from lakeloom.operators.joins import broadcast_if_small


def comparable(text: str) -> Column:
    """A text in lower case with single spaces and none at its ends."""
    return F.btrim(F.regexp_replace(F.lower(text), UNICODE_SEPARATORS, " "))


def pieces(text: str) -> Column:
    """The distinct runs of three characters; a shorter text is its own only piece."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(F.col(text), i, F.lit(3))))


def _rarest(texts: DataFrame, rows_with: DataFrame, least: float) -> DataFrame:
    """(text, pieces, piece) for the rarest pieces of each text: enough that a match shares one."""
    ranked = texts.select("text", F.explode("pieces").alias("piece")).join(rows_with, "piece")
    ordered = ranked.groupBy("text").agg(F.sort_array(F.collect_list(F.struct("texts", "piece")))["piece"].alias("pieces"))
    needed = F.size("pieces") - F.ceil(F.size("pieces") * least - 1e-9).cast("int") + 1
    return ordered.select("text", "pieces", F.explode(F.slice("pieces", F.lit(1), needed)).alias("piece"))


def most_similar(left: DataFrame, right: DataFrame, least: float = 0.7) -> DataFrame:
    """(text, match, similarity): the texts of ``right`` most similar to each text of ``left``, all tied ones.

    Both hold distinct non-null values in a column ``text``.  Similarity is the number of
    shared pieces over the number of pieces in either; pairs below ``least`` (above 0)
    do not count.  Texts of ``left`` much shorter or longer than all of ``right`` are left out
    at once: a few very long ones would outweigh all others.
    """
    left, right = (side.select("text", pieces("text").alias("pieces")) for side in (left, right))
    fewest, most = right.agg(F.min(F.size("pieces")), F.max(F.size("pieces"))).first()
    left = left.where(F.size("pieces").between((fewest or 0) * least - 1e-9, (most or 0) / least + 1e-9))
    rows_with = left.union(right).select(F.explode("pieces").alias("piece")).groupBy("piece").agg(F.count(F.lit(1)).alias("texts"))
    rows_with = broadcast_if_small(rows_with)
    one, two = _rarest(left, rows_with, least), _rarest(right, rows_with, least)
    near = one.join(two.select("piece", F.col("text").alias("match"), F.col("pieces").alias("others")), "piece")
    sizes = F.least(F.size("pieces"), F.size("others")) >= least * F.greatest(F.size("pieces"), F.size("others")) - 1e-9
    both = F.size(F.array_intersect("pieces", "others"))
    scored = near.where(sizes).select("text", "match", (both / (F.size("pieces") + F.size("others") - both)).alias("similarity")).where(F.col("similarity") >= least)
    best = scored.groupBy("text").agg(F.max("similarity").alias("best"), F.collect_set(F.struct("similarity", "match")).alias("matches"))
    tied = best.select("text", F.explode(F.filter("matches", lambda m: m["similarity"] == F.col("best"))).alias("m"))
    return tied.select("text", "m.match", "m.similarity")
