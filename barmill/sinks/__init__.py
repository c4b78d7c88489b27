"""Data sinks: file exports, snapshots, date-partitioned stores, keyed tables and the warehouse."""
