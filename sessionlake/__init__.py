"""Session analytics on Spark.

Replicates semi-structured user-session documents into a month-partitioned
Parquet replica (first-wins dedup, upsert by month and session key, no
deletes), checks the replica for repeated keys and misfiled rows, and keeps
two marts current: a daily session summary and session counts by device
type and browser.  Everything runs as DataFrame / Spark SQL / Structured
Streaming plans; see README.md for the layout.
"""

__version__ = "0.1.0"
