"""Writers: replay-safe Parquet tables, JDBC tables, message topics and text reports."""
