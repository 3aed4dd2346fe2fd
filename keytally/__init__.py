"""keytally: keyword analytics over large text collections, built on Spark.

The library reads raw delimited export lines, typed event feeds and label
tables, and answers "which records mention which keywords, how often, when
and by whom" as composable DataFrame transformations.  Every step is a plain
Spark DataFrame or SQL operation, so Catalyst prunes columns, pushes filters
into the Parquet scan and plans partial aggregation before each shuffle.

Sub-packages:

* ``functions`` - column expressions (text normalisation, tokenising,
  UTC time bucketing, keyword matching).
* ``sources``   - readers and writers: text lines, Parquet tables,
  quote-aware CSV record rebuilding, tab-separated reports.
* ``operators`` - reusable DataFrame -> DataFrame steps (line cleaning,
  keyword tagging and counting, top-k, sessions, graph algorithms).
* ``plans``     - the batch jobs and reports built from those steps.
* ``streaming`` - Structured Streaming jobs over the live tweet feed and
  landing export files.
"""

DEFAULT_KEYWORDS = (
    # The seven default sport keywords of the keyword count job, in their order.
    "shooting", "swimming", "badminton", "basketball", "boxing", "cycling", "football",
)

__all__ = ["DEFAULT_KEYWORDS"]
