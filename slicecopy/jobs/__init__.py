"""Runnable jobs over a folder of source tables.

Every job takes a SparkSession and the folder holding the tables as
``<name>.parquet`` and returns a DataFrame.  Jobs that write targets do so under
a fresh folder of the session's shared checkpoint folder and return what they
wrote, read back.  Where a job's result can be stated in SQL, the module holds
that statement as a ``*_SQL`` constant over views named after the tables.
"""
