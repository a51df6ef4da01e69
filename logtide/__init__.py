"""logtide: web access-log analytics on Spark.

Raw log lines become a typed, partitioned request table; requests are
counted and ranked by client, method, status, resource and time; clients
are located through an IPv4 range dimension or stored lookup replies; and
results go to files, Parquet tables or relational tables, in batch or with
Structured Streaming. Everything runs as built-in DataFrame operations.
"""

__version__ = "0.1.0"
