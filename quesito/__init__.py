"""quesito: Spark-native curation and reporting for coded household-survey answers.

Raw answer files arrive as delimited text under ``.../ano=YYYY/mes=MM/`` folders.
The library turns them into a labelled, partitioned Parquet store (the curated
layer), checks and loads that store into a relational serving table, and
computes the dashboard and data-quality reports on top of it.  Everything is
expressed as DataFrame operations so that Catalyst plans it and the work scales
with the cluster.

Layout:

* ``spec`` - the survey description: wanted source columns, codebooks, age
  bands, curated and serving schemas.
* ``functions`` - column expressions (period from path, decoding, lenient age
  parsing, age bands, answer predicates).
* ``sources`` - readers: CSV landing files, the curated store, older irregular
  files stored line by line, named tables.
* ``operators`` - DataFrame-to-DataFrame steps: conforming, decoding through a
  codebook table, deduplication, data-quality checks.
* ``sinks`` - partitioned Parquet writes, JDBC loads, serving-table upserts.
* ``plans`` - end-to-end jobs and reports built from the pieces above.
* ``streaming`` - Structured Streaming versions of the ingestion jobs.
"""

__all__ = ["spec"]
