"""Writers: day-partitioned and versioned tables, key-value hashes, JDBC upserts."""
