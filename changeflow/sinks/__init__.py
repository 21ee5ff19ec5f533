"""Writers: versioned Parquet tables, JSON staging folders and JDBC tables."""
