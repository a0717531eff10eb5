"""Court-case metadata on Spark.

Reads saved pages of a paged REST feed (federal cases) and files of a bulk
case archive (state cases), normalizes both into one ten-column table, checks
its quality, stores it (partitioned Parquet, CSV, SQL table, JSON Lines
archive) and reports on case volume over time, court activity, federal and
state coverage and field completeness.  Every step is a DataFrame job.
"""

__version__ = "0.1.0"
