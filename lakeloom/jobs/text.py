"""Word-count and corpus queries over the table of text lines (``corpus_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators import phrases as P
from lakeloom.operators import words as W
from lakeloom.session import work_dir
from lakeloom.sources import text as TX
from lakeloom.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines")


def word_count_raw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw whitespace-token counts written as word-tab-count text; returns the written counts."""
    out = work_dir(spark, "word_count_raw") + "/counts"
    TX.write_counts_text(W.word_count_raw(_lines(spark, data_dir)), out, mode="error")
    return TX.read_counts_text(spark, out).orderBy("word")


# DuckDB reference: split on the five raw separators.
WORD_COUNT_RAW_JOB_SQL = """
SELECT word, COUNT(*) AS occurrences FROM (
    SELECT unnest(regexp_split_to_array(line, '[ \\t\\n\\r\\f]+')) AS word FROM corpus_lines
) WHERE word <> '' GROUP BY word ORDER BY word
"""


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised word counts written as word-tab-count text; shows the 30 top words and returns the written counts."""
    out = work_dir(spark, "word_count") + "/counts"
    TX.write_counts_text(W.word_count(_lines(spark, data_dir)), out, mode="error")
    counts = TX.read_counts_text(spark, out).orderBy(F.desc("occurrences"), "word")
    counts.show(30, truncate=False)
    return counts


# DuckDB reference: lower-case, split on Unicode whitespace, strip outer punctuation.
_NORMALIZED_TOKENS_SQL = """
SELECT regexp_replace(t, '^[.,;:!?"''()\\[\\]]+|[.,;:!?"''()\\[\\]]+$', '', 'g') AS word FROM (
    SELECT unnest(regexp_split_to_array(lower(line),
        '[\\x{0009}-\\x{000D}\\x{001C}-\\x{001F}\\x{0020}\\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+')) AS t
    FROM corpus_lines
)"""

WORD_COUNT_JOB_SQL = f"""
SELECT word, COUNT(*) AS occurrences FROM ({_NORMALIZED_TOKENS_SQL}) WHERE word <> '' GROUP BY word
ORDER BY occurrences DESC, word
"""


def top_words(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """The n most frequent normalised words."""
    return W.top_words(W.word_count(_lines(spark, data_dir)), n)


TOP_WORDS_SQL = f"""
WITH c AS (SELECT word, COUNT(*) AS occurrences FROM ({_NORMALIZED_TOKENS_SQL}) WHERE word <> '' GROUP BY word)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY occurrences DESC, word) AS INTEGER) AS rank, word, occurrences
FROM c ORDER BY occurrences DESC, word LIMIT 30
"""


def compare_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words whose raw and normalised counts differ, read back from both written outputs."""
    root = work_dir(spark, "compare_word_counts")
    lines = _lines(spark, data_dir)
    TX.write_counts_text(W.word_count_raw(lines), root + "/raw")
    TX.write_counts_text(W.word_count(lines), root + "/normalized")
    return W.compare_counts(TX.read_counts_text(spark, root + "/raw"), TX.read_counts_text(spark, root + "/normalized"))


COMPARE_WORD_COUNTS_SQL = f"""
WITH r AS (SELECT word, COUNT(*) AS n FROM (
               SELECT unnest(regexp_split_to_array(line, '[ \\t\\n\\r\\f]+')) AS word FROM corpus_lines)
           WHERE word <> '' GROUP BY word),
z AS (SELECT word, COUNT(*) AS n FROM ({_NORMALIZED_TOKENS_SQL}) WHERE word <> '' GROUP BY word)
SELECT COALESCE(r.word, z.word) AS word, COALESCE(r.n, 0) AS raw_count, COALESCE(z.n, 0) AS normalized_count,
       COALESCE(z.n, 0) - COALESCE(r.n, 0) AS difference
FROM r FULL OUTER JOIN z ON r.word = z.word
WHERE COALESCE(r.n, 0) <> COALESCE(z.n, 0)
"""


def read_counts_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the normalised word count as text and read it back into a table."""
    out = work_dir(spark, "read_counts_text") + "/counts"
    TX.write_counts_text(W.word_count(_lines(spark, data_dir)), out)
    return TX.read_counts_text(spark, out)


READ_COUNTS_TEXT_SQL = WORD_COUNT_JOB_SQL


def stage_text_corpus(spark: SparkSession, data_dir: str, pattern: str = "*.txt") -> DataFrame:
    """Load the lines of files matching ``pattern`` into a staged table; a rerun replaces it."""
    dest = work_dir(spark, "staged_corpus") + "/lines"
    lines = _lines(spark, data_dir)
    TX.stage_lines(lines, dest, pattern)
    TX.stage_lines(lines, dest, pattern)  # a repeated load replaces, never duplicates
    return spark.read.parquet(dest)


STAGE_TEXT_CORPUS_SQL = """
SELECT file_name, line_no, line FROM corpus_lines WHERE file_name LIKE '%.txt'
"""


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count and UTF-8 size per text file."""
    return TX.corpus_stats(_lines(spark, data_dir))


CORPUS_STATS_SQL = """
SELECT file_name, COUNT(*) AS lines, CAST(SUM(strlen(line) + 1) AS BIGINT) AS bytes FROM corpus_lines GROUP BY file_name
"""


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent normalised words and estimated counts from one bounded-memory pass."""
    return W.approx_top_words(_lines(spark, data_dir))


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store where each word occurs, ordered by word so that a lookup skips all other parts; return the index."""
    path = work_dir(spark, "word_index") + "/index"
    index = W.word_index(_lines(spark, data_dir))
    index.repartitionByRange("word", "file_name").sortWithinPartitions("word", "file_name").write.parquet(path)
    return spark.read.parquet(path)


WORD_INDEX_SQL = f"""
WITH t AS ({_NORMALIZED_TOKENS_SQL.replace("AS word FROM (", "AS word, file_name, line_no FROM (").replace("AS t", "AS t, file_name, line_no")})
SELECT word, file_name, COUNT(*) AS occurrences, list_sort(list(DISTINCT line_no)) AS line_nos
FROM t WHERE word <> '' GROUP BY word, file_name
"""


def phrase_search(spark: SparkSession, data_dir: str, phrase: str = "de la") -> DataFrame:
    """Every line that holds ``phrase``, found from a stored index of word positions."""
    path = work_dir(spark, "phrase_index")
    P.store_positions(_lines(spark, data_dir), path)
    return P.find_phrase(spark, path, phrase)


_LINE_WORDS_SQL = """
SELECT *, [w FOR w IN [regexp_replace(t, '^[.,;:!?"''()\\[\\]]+|[.,;:!?"''()\\[\\]]+$', '', 'g') FOR t IN regexp_split_to_array(lower(line),
    '[\\x{0009}-\\x{000D}\\x{001C}-\\x{001F}\\x{0020}\\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+')]
    IF w <> ''] AS words FROM corpus_lines"""
PHRASE_SEARCH_SQL = f"""
SELECT * FROM (SELECT file_name, line_no, len([i FOR i IN range(1, len(words)) IF words[i] = 'de' AND words[i + 1] = 'la']) AS occurrences, line
               FROM ({_LINE_WORDS_SQL})) WHERE occurrences > 0
"""
