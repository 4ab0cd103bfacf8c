"""lakeforge: lakehouse pipelines on stock Apache Spark.

Batch and incremental data pipelines over plain files: ingestion, relational and
nested-data queries, updates and merges, versioned snapshots, table maintenance,
data-quality rules, change data capture and bronze/silver/gold streaming flows.
Everything is expressed with the DataFrame, SQL and Structured Streaming APIs.
"""

__version__ = "0.1.0"
