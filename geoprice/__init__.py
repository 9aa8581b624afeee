"""Regional housing-price analytics on Spark.

The package turns a long time series of prices per indicator, region and month,
plus its lookup tables, into a cleaned place dimension (``geo``), a wide price
table, and reports and models over rents and home values.  Every function maps
DataFrames to DataFrames; the caller owns the SparkSession and supplies paths.

Sub-packages:

* ``sources``   -- declared schemas, table loading, text files, landed API pages, HTML.
* ``functions`` -- Column expressions for packed region strings.
* ``operators`` -- reusable DataFrame operators: first-match vocabulary lookup,
  skew-safe exact medians, repeatable sampling, data-quality profiles.
* ``plans``     -- the flows: geo, prices, fact loading and merging, trends,
  audits, feature engineering and models, analytics.
* ``streaming`` -- Structured Streaming versions of the feed and median flows.
"""

__version__ = "0.1.0"
