"""tickmart: a Spark-native crypto market-data warehouse.

Decodes captured exchange trade messages, daily coin snapshots and a daily
market-mood index, lands them as partitioned Parquet (batch or Structured
Streaming), builds staging views, daily price bars, coin metrics and a star
schema, checks data quality and answers dashboard reports.  Every step is a
DataFrame function on built-in Spark expressions.
"""

__version__ = "0.1.0"
