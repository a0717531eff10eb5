"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

Input tables are Parquet files named after the table (``api_pages``,
``bulk_files``, ``archive_lines``, ``case_metadata``, ``feed_courts``) in one
folder.  Every job returns a DataFrame; jobs that write also write their side
outputs under a fresh folder of the session's shared checkpoint folder unless
given one.
"""
