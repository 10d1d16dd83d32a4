"""Data sources and sinks: Parquet directories, databases, SQL templates and the outbox."""
