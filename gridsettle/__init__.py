"""gridsettle: electricity-grid settlement ingestion on Spark.

Landed ZIP, CSV and decoded workbook grids from the five regional grid bodies
become one ``readings`` table: rows attributed to power stations, columns and
units harmonised, revisions resolved, geography attached, stored as a
partitioned Parquet lake with coverage reports.  Every operator is a plain
function from DataFrames to a DataFrame, so they compose with
``DataFrame.transform`` and run unchanged in batch or inside a streaming
``foreachBatch``.
"""

__version__ = "0.1.0"
