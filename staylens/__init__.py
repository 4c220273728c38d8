"""staylens: short-term rental analytics on Apache Spark.

Market reports, neighbourhood assignment by point-in-polygon, TF-IDF
keywords and alternative-listing recommendations, written as lazy
DataFrame operators that Catalyst plans and Spark runs at any scale.

Layout:

* ``staylens.sources``   -- typed readers and writers for the rental tables.
* ``staylens.functions`` -- column expressions (prices, amenity sets, text
  cleaning, great-circle distance, point-in-polygon tests).
* ``staylens.operators`` -- DataFrame-to-DataFrame operators.
* ``staylens.plans``     -- ready-to-run jobs of ``(spark, data_dir)``.
* ``staylens.streaming`` -- incremental versions of the review and
  calendar reports built on Structured Streaming.
"""

__version__ = "0.1.0"
