"""auditlake: internal-audit and risk reporting on Spark DataFrames.

The library lands CSV extracts as bronze Parquet tables with row-level
lineage, cleanses them into silver tables, builds the gold reporting tables
(amber findings and entity risk evolution) and the dashboard queries over
them, and keeps the findings change feed applied in batch or as a stream.

Layout:

* ``functions``  column expressions (trimming, lenient dates and scores,
  category normalisation, finding ageing, score bands and trends).
* ``sources``    CSV and Parquet scans and sinks, lineage stamping and
  file-order row numbers, the table layout of a lake folder.
* ``operators``  reusable DataFrame operators: weighted fan-out counts,
  top-1 per key, near-duplicate detection, connected components, exact
  stratified sampling, approximate sketches.
* ``plans``      the jobs: bronze, silver, gold, reports, data quality,
  change-feed analytics, history and merges.
* ``streaming``  Structured Streaming jobs over the change feed.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
