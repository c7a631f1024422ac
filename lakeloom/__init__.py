"""lakeloom: batch lakehouse analytics written with Spark's DataFrame and SQL APIs.

Areas:

* ``sources``   – reading tables, raw CSV deliveries and text corpora; writing sinks.
* ``functions`` – column expressions: exact money arithmetic, tokenizers, calendars.
* ``operators`` – DataFrame -> DataFrame building blocks: sales aggregates, rankings,
  word counts, commit-log analysis and bounded-memory sketches.
* ``plans``     – multi-step jobs: the Bronze -> Silver -> Gold pipeline, versioned
  tables with history, catalog housekeeping and the sales report.
* ``streaming`` – Structured Streaming versions of the ingestion and aggregation jobs.
* ``jobs``      – one function per named query, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
