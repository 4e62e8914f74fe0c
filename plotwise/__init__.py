"""plotwise: property-listing analytics on Spark.

The package turns stored listing pages and scraped listing text into typed
listing tables, keeps those tables current in batch or as streams, and computes
market reports, buyer matching, notification digests and price models on them.

Subpackages
-----------
functions  Column -> Column expressions (Vietnamese number, price and label rules).
sources    Readers and writers: Parquet tables, TSV, link lists, dictionary files.
operators  DataFrame -> DataFrame operators (cleaning, loading, reports, matching,
           pricing, page extraction).
plans      Jobs that read a folder of tables and run one end-to-end task.
streaming  Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
