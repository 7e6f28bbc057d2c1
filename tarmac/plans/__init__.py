"""One function per query, (spark, data_dir) -> DataFrame, and the end-to-end jobs."""
