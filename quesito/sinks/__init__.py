"""Writers: the partitioned curated store and the serving table (JDBC or Parquet)."""
