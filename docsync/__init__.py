"""docsync: build nested, search-ready product and place documents with Spark.

The library turns normalised marketplace, catalog and places tables into nested
documents and keeps them current from a change log.  Every job is a function
from DataFrames to DataFrames:

* ``docsync.sources``   - reading tables with declared schemas, JDBC and streams.
* ``docsync.functions`` - column expressions (text cleaning, JSON, GeoJSON, ...).
* ``docsync.operators`` - table operators (changes, prices, sales, categories, ...).
* ``docsync.plans``     - named jobs of ``(spark, root)`` and document builders.
* ``docsync.streaming`` - Structured Streaming loops over the change feeds.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
