"""Writers: partitioned files, text lines, topics, databases and search indexes."""
