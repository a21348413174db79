"""feedmart: contract-driven loading of retail vendor deliveries into a product star schema, on Spark.

Vendors deliver delimited files under a contract. Each load is a run. The library turns the landed
files into staged warehouse rows, keeps the latest version of each product, derives category-level
parent rows, finds new members, assigns surrogate and security keys and upserts the product
dimension, with a claim ledger that orders concurrent runs.

Everything is a DataFrame transformation planned by Catalyst:

- ``functions``: column expressions (date normalisation, natural keys, file-kind aliases,
  delimited-field splitting).
- ``operators``: reusable DataFrame -> DataFrame steps (latest per key, unanimous rollup, schema
  conforming, anti-join of known members, upserts, distributed row numbering, claim heads).
- ``sources``: tables, landed deliveries, staging, archives and JDBC.
- ``plans``: the jobs, each a function of ``(spark, folder, ...)`` returning a DataFrame.
- ``streaming``: Structured Streaming jobs over the landing listing.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
