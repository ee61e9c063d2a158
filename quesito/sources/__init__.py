"""Readers: landed CSV files, warehouse tables, the partitioned curated store and older line-stored files."""
