"""kestrel: follower-graph statistics, a TF-IDF inverted index over wiki dumps,
k-means, link-graph traversal of stored pages, wrapping-grid neighbourhoods and
fairness metrics over event logs, expressed as Spark DataFrame jobs.

Operators take and return DataFrames; ``kestrel.plans`` wires them to tables
stored as Parquet in one folder.
"""

__all__ = ["session"]
