"""The corpus queries: each applies one operator to its whole table.

Every function takes the session and the folder of Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.decontamination import find_leaks, words_hit
from lakeloom.llm.filter_audit import audit_filters
from lakeloom.llm.graph_search import search_graphs
from lakeloom.llm.main_text import main_text
from lakeloom.llm.mixing import plan_mix
from lakeloom.llm.near_duplicates import near_duplicates
from lakeloom.llm.nearest import top_matches
from lakeloom.llm.quality import learn_quality, quality_score
from lakeloom.llm.secret_scan import BASE_RULES, secret_spans
from lakeloom.llm.token_counts import token_counter
from lakeloom.llm.url_filter import judge_urls

#: Documents with this score or more count as good.
GOOD_SCORE = 0.7
#: Allowed and blocked parts of the web: host, beginning of the path, verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
#: Documents above this many tokens do not fit a training window.
WINDOW_TOKENS = 1024


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of the documents whose labels are kept for testing."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learnt without the held-out quarter."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    classifier = learn_quality(docs.where(~held_out()), labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score("text", classifier).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose word pairs agree to 80 percent, and which one of each is kept."""
    return near_duplicates(table(spark, data_dir, "documents"), shingle=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of the sources."""
    plan = plan_mix(table(spark, data_dir, "documents")).documents
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return top_matches(table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    text = F.coalesce("text", F.lit(""))
    counted = table(spark, data_dir, "documents").select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), token_counter(spark)("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > WINDOW_TOKENS)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document: counts of the common kinds, and the place of each."""

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    found = table(spark, data_dir, "documents").select("doc_id", secret_spans("text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("found", lambda x: x["kind"].isin([rule.kind for rule in BASE_RULES]))
    return found.select("doc_id", *[count(rule.kind) for rule in BASE_RULES], F.sha2(written(base), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of how many items."""
    found = find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        F.col("leaks.n_words").alias("n_words"),
        words_hit().alias("n_hit"),
        F.size("leaks.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"),
        (F.size("leaks.ranges") > 0).alias("contaminated"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL of each page may be crawled, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page."""
    pages = table(spark, data_dir, "pages")
    return pages.select("page_id", "url", main_text(spark, "html").alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))


def graph_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors found for every hundredth vector among all others."""
    return search_graphs(table(spark, data_dir, "embeddings"), F.col("id") % 100 == 0)


def filter_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five document filters removes from each source, in every order they could run in."""
    return audit_filters(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
