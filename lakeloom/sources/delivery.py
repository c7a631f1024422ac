"""Raw CSV deliveries stored one row per physical line: classification and parsing.

A delivery is one (file_name, arrived_at).  Each line is classified after one
trailing carriage return is dropped:

* ``blank``       – empty line,
* ``header``      – the header text, optionally preceded by U+FEFF,
* ``quarantined`` – not exactly seven CSV fields,
* ``parsed``      – a sale row.

Fields are split with a JVM regular expression (comma separator; a field wholly
in double quotes may hold commas and loses its quotes, ``""`` inside standing for
one quote).  Typed fields ignore surrounding spaces and become null when empty
or malformed; text fields are kept exactly, empty becoming null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

HEADER = "id,sale_date,product,category,quantity,unit_price,region"
BOM = "\ufeff"
FIELD_COUNT = 7

# One field per match over ',' + line: a quoted field that ends at a comma or at
# the end of the line, or else any run of non-commas.
FIELD_PATTERN = r',("(?:[^"]|"")*"(?=,|\z)|[^,]*)'

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
PRICE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]{0,2})?$"

KIND_BLANK, KIND_HEADER, KIND_QUARANTINED, KIND_PARSED = "blank", "header", "quarantined", "parsed"


def classify(lines: DataFrame) -> DataFrame:
    """Adds ``text`` (line without one trailing CR), ``fields`` (split CSV fields) and ``kind``."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    staged = lines.withColumn("text", text)
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("text")), F.lit(FIELD_PATTERN), 1)
    staged = staged.withColumn("fields", fields)
    kind = (
        F.when(F.col("text") == "", F.lit(KIND_BLANK))
        .when(F.col("text").isin(HEADER, BOM + HEADER), F.lit(KIND_HEADER))
        .when(F.size("fields") != FIELD_COUNT, F.lit(KIND_QUARANTINED))
        .otherwise(F.lit(KIND_PARSED))
    )
    return staged.withColumn("kind", kind)


def _unquote(f: Column) -> Column:
    """A field wholly in double quotes without them, ``""`` read as one quote."""
    inner = F.regexp_replace(F.regexp_replace(F.substring(f, 2, 2147483647), '"$', ""), '""', '"')
    # Most fields have no quote, which is seen without the pattern.
    return F.when(f.startswith('"') & f.rlike(r'(?s)^".*"$') & (F.length(f) >= 2), inner).otherwise(f)


def _field(i: int) -> Column:
    return _unquote(F.get(F.col("fields"), i))


def _typed(field: Column, pattern: str, to: str) -> Column:
    t = F.trim(field)
    return F.when(t.rlike(pattern), t.try_cast(to))


def _text(field: Column) -> Column:
    return F.when(field != "", field)


def parsed_values(classified: DataFrame) -> DataFrame:
    """The seven typed sale values of classified lines (null for non-parsed lines)."""
    f = [_field(i) for i in range(FIELD_COUNT)]
    return classified.select(
        "*",
        _typed(f[0], INTEGER_PATTERN, "bigint").alias("id"),
        _typed(f[1], DATE_PATTERN, "date").alias("sale_date"),
        _text(f[2]).alias("product"),
        _text(f[3]).alias("category"),
        _typed(f[4], INTEGER_PATTERN, "bigint").alias("quantity"),
        _typed(f[5], PRICE_PATTERN, "decimal(12,2)").alias("unit_price"),
        _text(f[6]).alias("region"),
    )


SALE_VALUES = ["id", "sale_date", "product", "category", "quantity", "unit_price", "region"]


def bronze_rows(lines: DataFrame, ingestion_ts: Column) -> DataFrame:
    """Bronze sale rows of the parsed lines, with source_file and ingestion_ts."""
    parsed = parsed_values(classify(lines).where(F.col("kind") == KIND_PARSED))
    return parsed.select(*SALE_VALUES, F.col("file_name").alias("source_file"), ingestion_ts.alias("ingestion_ts"))


def quarantine_rows(lines: DataFrame) -> DataFrame:
    """Lines that are not seven-field records, with file, arrival, line number and reason."""
    c = classify(lines).where(F.col("kind") == KIND_QUARANTINED)
    return c.select(
        "file_name", "arrived_at", "line_no", "line",
        F.concat(F.lit("expected 7 fields, found "), F.size("fields").cast("string")).alias("reason"),
    )


def validation_report(lines: DataFrame) -> DataFrame:
    """Per delivery: all lines, blank, header, quarantined and parsed lines, and parsed rows with nulls."""
    p = parsed_values(classify(lines))
    any_null = None
    for c in SALE_VALUES:
        any_null = F.col(c).isNull() if any_null is None else (any_null | F.col(c).isNull())
    k = F.col("kind")
    return p.groupBy("file_name", "arrived_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(k == KIND_BLANK).alias("blank_lines"),
        F.count_if(k == KIND_HEADER).alias("header_lines"),
        F.count_if(k == KIND_QUARANTINED).alias("quarantined_lines"),
        F.count_if(k == KIND_PARSED).alias("parsed_rows"),
        F.count_if((k == KIND_PARSED) & any_null).alias("rows_with_nulls"),
    )


def read_csv_folder(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """The lines of every file below ``folder``, read by ``spark.read`` or ``spark.readStream``.

    A line ends only at a newline, also inside quotes, so large files are split
    among tasks.  ``file_name`` is the file's own name without folders and
    ``arrived_at`` its modification time; lines are not numbered.  Files whose names
    begin with an underscore or a dot are skipped, as Spark does everywhere.
    """
    lines = reader.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    # Spark gives the name URL-encoded, but leaves a plus sign as it is.
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return lines.select(
        name.alias("file_name"), F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"), F.col("_metadata.file_modification_time").alias("arrived_at"),
    )


def redelivery_differences(lines: DataFrame) -> DataFrame:
    """Lines that differ between each delivery of a file and the one before it, or one ``repeat`` row if none does.

    Blank and header lines, line ends and line order make no difference.  Each
    delivery counts its lines for itself and against the next one, so all pairs of
    deliveries are compared in a single aggregate.
    """
    order = Window.partitionBy("file_name").orderBy("arrived_at")
    deliveries = lines.select("file_name", "arrived_at").distinct().select(
        "file_name", "arrived_at", F.lag("arrived_at").over(order).alias("before"), F.lead("arrived_at").over(order).alias("after")
    )
    content = classify(lines).where(~F.col("kind").isin(KIND_BLANK, KIND_HEADER))
    counted = content.groupBy("file_name", "arrived_at", "text").agg(F.count(F.lit(1)).alias("n")).join(deliveries, ["file_name", "arrived_at"])
    own = F.struct(F.col("before").alias("previous_arrived_at"), F.col("arrived_at"), F.col("n"))
    against = F.struct(F.col("arrived_at").alias("previous_arrived_at"), F.col("after").alias("arrived_at"), (-F.col("n")).alias("n"))
    pairs = counted.select("file_name", "text", F.inline(F.array(own, against))).where("previous_arrived_at is not null and arrived_at is not null")
    key = ["file_name", "previous_arrived_at", "arrived_at"]
    changed = pairs.groupBy(*key, "text").agg(F.sum("n").alias("n")).where("n <> 0").select(
        *key, F.when(F.col("n") > 0, "added").otherwise("removed").alias("change"), F.col("text").alias("line"), F.abs("n").alias("copies")
    )
    resent = deliveries.where("before is not null").select("file_name", F.col("before").alias("previous_arrived_at"), "arrived_at")
    same = resent.join(changed.select("file_name", "arrived_at").distinct(), ["file_name", "arrived_at"], "left_anti")
    return changed.unionByName(
        same.select(*key, F.lit("repeat").alias("change"), F.lit(None).cast("string").alias("line"), F.lit(0).cast("bigint").alias("copies"))
    )
