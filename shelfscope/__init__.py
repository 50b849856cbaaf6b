"""shelfscope: Spark-native analytics for the product catalog of a digital game store.

The package turns raw product-detail responses into a validated, typed catalog, keeps
daily snapshots and a current catalog up to date (in batches or as a stream), and
publishes catalog reports in both SQL and DataFrame forms.

Sub-packages:

* ``functions`` - column expressions (prices, dates, tags, text cleaning, strict JSON reads)
* ``sources``   - readers and writers (payloads, id-list pages, CSV snapshots, keyed tables)
* ``operators`` - reusable DataFrame operators (shares, tag statistics, components, sketches)
* ``plans``     - the jobs themselves: reports, ingest planning, quality checks, models
* ``streaming`` - Structured Streaming versions of ingest and running aggregates
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
