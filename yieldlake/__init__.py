"""yieldlake: analytics over the crawl history of listed real-estate investment funds.

The library turns captured fund pages into typed snapshot, payout and error tables,
derives yield and payout-stability metrics, and builds the fund report (error summary,
sector tables, screened picks and watchlist).  Every operator is a function from Spark
DataFrames to a Spark DataFrame, so a whole job is one logical plan that Catalyst
optimises and the cluster runs; nothing is collected to the driver.

Subpackages:

* ``sources``   -- readers and writers of the stored history and of captured pages.
* ``functions`` -- column expressions: Brazilian number and date parsing, decimal
  rounding, and the HTML reader that runs inside Arrow batches on the executors.
* ``operators`` -- table-level operators (extraction, normalisation, metrics,
  summaries, history analyses, approximate and model-based queries).
* ``plans``     -- whole jobs: ingest a crawl, merge runs into the store, the report.
* ``streaming`` -- Structured Streaming versions of ingest and monitoring.
"""

__version__ = "0.1.0"
