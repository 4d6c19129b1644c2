"""tallyhouse: loads and marts for a retail order warehouse, built on Spark DataFrames.

The package ingests relational source tables into date-partitioned Parquet
(full, ranged and incremental loads that are safe to rerun), reconciles row
counts between source and target, and builds the sales-commission and
sales-stats marts plus a set of analytics over the order lines.
"""

__all__ = ["session", "schemas"]
