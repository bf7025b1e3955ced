"""Named jobs: each takes a SparkSession and the folder holding the market tables.

Jobs set the session time zone to UTC, read the tables they need, compose
operators and return a DataFrame. Jobs whose purpose includes writing a
table (metrics table, extracts, tick log, quarantine) write it below the
shared folder named by ``spark.checkpoint.dir`` and return the table read back.
"""
