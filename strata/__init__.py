"""strata: a medallion (bronze / silver / gold) lake for paged directory APIs, on Spark.

Bronze keeps raw API pages and stored JSON snapshots, silver is a country-partitioned
Parquet history of trimmed, stamped batches, and gold publishes sorted aggregates.
Every operator is a plain function over DataFrames, so jobs compose with
``DataFrame.transform`` and Catalyst plans the whole chain.
"""

__all__ = ["session", "schemas"]
