"""tessera: data jobs for tables and streams, expressed on Spark DataFrames, MLlib and Structured Streaming."""

__version__ = "0.1.0"
