"""Runnable queries of (spark, tables_dir) and the end-to-end batch job."""
