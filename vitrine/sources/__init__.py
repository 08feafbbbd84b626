"""Readers and writers: stored tables, landing CSV files, the partitioned
history, the snapshot, the cumulative CSV log, catalog tables and JDBC."""
