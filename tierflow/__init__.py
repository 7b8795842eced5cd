"""tierflow: layered (bronze, silver, gold) data pipelines on Apache Spark.

The library is a set of DataFrame-to-DataFrame operators, file and table
sources and sinks, column functions and end-to-end jobs built from them.
Every job is expressed with Spark's DataFrame, SQL and Structured Streaming
APIs so that Catalyst plans it and the work scales with the cluster.
"""

__all__ = ["session"]
