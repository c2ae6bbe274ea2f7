"""reelrank: movie recommendation and item-similarity jobs on Spark DataFrames.

The package is organised by what a data team touches:

* ``sources``   - explicit-schema readers and writers for the catalog, ratings,
  query batches and raw CSV drop files.
* ``functions`` - column expressions (genre sets, titles, rating validity,
  seeded factor initialisation) that stay inside Spark's code generation.
* ``operators`` - DataFrame -> DataFrame building blocks: cleaning, statistics,
  rating matrices, TF-IDF, neighbour search, fuzzy matching, factorization,
  ingestion of drop files and approximate summaries.
* ``plans``     - end-to-end jobs taking ``(spark, folder)`` that read the
  tables, run the operators and return (or write) the result.
* ``streaming`` - Structured Streaming jobs over the ratings table and
  rating drop files, with checkpointed, restartable sinks.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
