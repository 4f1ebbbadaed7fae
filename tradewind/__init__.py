"""Trade and fire-weather analytics on Spark.

The package turns landed trade extracts and fire-station readings into reports.
Every job is a function that takes DataFrames (or a SparkSession and paths) and
returns a DataFrame, so Catalyst plans the whole job: filters and column
selection reach the Parquet scan, aggregates run partially before each shuffle,
and nothing is collected to the driver except small, bounded model state.

Sub-packages:

- ``functions``: column expressions that encode the row rules (trimming,
  number validation, header detection, name normalization).
- ``sources``: readers for the stored tables and raw delimited text, and the
  text-report writers.
- ``operators``: reusable grouped steps (keep-first deduplication, top-n per
  group, exact rank selection, most frequent value).
- ``plans``: the jobs themselves, one module per family.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
