"""Shared-bike trip analytics on Spark.

The package turns monthly trip files into cleaned, partitioned Parquet, loads them into monthly
catalog tables, derives per-trip measures (duration, distance, time band) and builds the three
monthly reports (peak usage, station popularity, rider behaviour), plus data-quality checks,
multi-month analytics, archive unpacking and incremental (streaming) ingestion.

Everything is expressed with the DataFrame API so that Catalyst prunes columns, pushes filters
into the Parquet scans and plans aggregations with partial (map-side) combining.

Layout:

* ``functions``  Column -> Column expressions (durations, time bands, distance, periods).
* ``operators``  DataFrame -> DataFrame steps: cleaning, staging, enrichment, reports, checks.
* ``sources``    readers and writers: CSV landing folders, ZIP archives, Parquet store, tables.
* ``plans``      composed jobs: monthly models, monthly refresh, backfill of a period range.
* ``streaming``  Structured Streaming versions of ingestion and of the running reports.
"""

__all__ = ["schemas", "session"]
