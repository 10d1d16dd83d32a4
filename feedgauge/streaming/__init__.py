"""Structured Streaming jobs that incrementally update tables as event files arrive.

Rows are counted however late they arrive, so no watermark could evict their aggregates from Spark's
state store. Aggregates are therefore stored in date-partitioned tables, and a micro-batch updates
only the partitions it has events for. Half-hourly aggregates are small and are updated in place.
Per-user aggregates are appended to a ledger, and the published metrics are adjusted by the delta
for the users in each batch.

Each job stores its tables and checkpoint in one directory. They must stay consistent, so move or
delete the directory as a whole.
"""
