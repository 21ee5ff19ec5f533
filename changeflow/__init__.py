"""changeflow: Spark jobs that turn database change logs into current-state tables.

Subpackages: ``functions`` (column functions), ``sources`` (readers), ``operators`` (DataFrame
operators), ``plans`` (replication runs), ``sinks`` (versioned tables, JSON staging, JDBC),
``streaming`` (Structured Streaming jobs) and ``jobs`` (ready-to-run jobs over an input folder).
"""
