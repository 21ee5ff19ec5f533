"""DataFrame operators over change logs, DDL logs, offset ledgers and target tables."""
