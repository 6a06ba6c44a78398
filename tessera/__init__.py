"""tessera: text, table, keyed-store, document, graph and stream analytics on Spark.

Every job is a function from DataFrames to DataFrames (``operators``), composed
into runnable jobs over a folder of Parquet tables (``plans``).  Batch work is
plain DataFrame/SQL; stream work is Structured Streaming.
"""

__version__ = "0.1.0"
