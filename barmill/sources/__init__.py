"""Data sources: Parquet tables, object storage buckets and the CSV objects delivered to them."""
