"""End-to-end jobs, each a function of (spark, base_dir) over the stored tables."""
