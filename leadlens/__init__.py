"""leadlens: lead scoring and CRM analytics on Spark.

The library turns raw mailing-list, tag, purchase and sales exports into a
labelled lead table, conversion and sales KPIs, data profiles, unsubscribe
cost projections and a purchase-propensity model that scores tables and
streams.  Every job is a plain function from DataFrames to DataFrames built on
the DataFrame API, MLlib and Structured Streaming.

Layout:

* ``leadlens.sources``   - declared schemas, table reads, CSV and JDBC ingest,
  versioned table writes.
* ``leadlens.functions`` - column expressions (parsing, ratios, cost formulas,
  stable hashes).
* ``leadlens.operators`` - relational building blocks and analytics.
* ``leadlens.streaming`` - incremental jobs over arriving files.
* ``leadlens.plans``     - end-to-end jobs that read a source folder.
"""

__version__ = "0.1.0"
