"""Storage plans: the batch-partitioned Parquet store and its compaction."""
