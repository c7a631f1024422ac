"""Prepares a text corpus for training, one written stage after another.

``run(spark, data_dir)`` reads the tables ``documents``, ``labels`` and
``benchmark`` in ``data_dir``.  Each stage takes all documents that the stage
before it kept, and its result is written before the next one reads it, so a lost
executor never sets the job back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.decontamination import find_leaks, longest_stretch, words_hit
from lakeloom.llm.mixing import draw_mix, plan_mix
from lakeloom.llm.near_duplicates import near_duplicates
from lakeloom.llm.quality import learn_quality, quality_score
from lakeloom.llm.queries import GOOD_SCORE, held_out, table
from lakeloom.llm.secret_scan import redacted, secret_spans
from lakeloom.llm.storage import stored
from lakeloom.operators.joins import broadcast_if_small

#: Consecutive words of the benchmark that give a document away.
LEAKED_WORDS = 10


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects; null and empty texts are judged as empty."""
    classifier = learn_quality(docs.where(~held_out()), table(spark, data_dir, "labels").where(~held_out()))
    return docs.where(quality_score("text", classifier) >= GOOD_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group whose five-word shingles agree to 80 percent.

    Rows that share an id count by their text, and of rows that repeat both one stays.
    So do null and blank texts, once for each id.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    rows = near_duplicates(keyed, id_column="_key").groupBy("_key")
    found = stored(rows.agg(F.first("kept").alias("kept"), F.count("*").alias("rows")).where("not kept or rows > 1"), "copies")
    single = keyed.join(broadcast_if_small(found.select("_key")), "_key", "left_anti")
    repeated = keyed.join(broadcast_if_small(found.where("kept").select("_key")), "_key", "left_semi").dropDuplicates(["_key"])
    return single.unionByName(repeated).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that hold ten words of the benchmark in a row, or consist of it by half.

    So a short item, such as a single word, does not cost every text that happens to
    hold it.  Null and empty texts have no words and stay.
    """
    found = find_leaks(docs, table(spark, data_dir, "benchmark"), into="_leaks")
    leaked = (longest_stretch("_leaks") >= LEAKED_WORDS) | (2 * words_hit("_leaks") >= F.col("_leaks.n_words"))
    return found.where((F.size("_leaks.ranges") == 0) | ~leaked).drop("_leaks")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces each secret by its kind; documents without secrets, and null texts, stay as they are."""
    found = docs.withColumn("_spans", secret_spans("text"))
    text = redacted(F.col("text"), F.col("_spans"))
    size = F.when(F.size("_spans") > 0, F.length(text).cast("bigint")).otherwise(F.col("n_chars"))
    return found.withColumns({"text": text, "n_chars": size}).drop("_spans")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draws the training mix: a row for each copy of a document, with its output shard."""
    return draw_mix(docs, plan_mix(docs))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` and returns the mix."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
