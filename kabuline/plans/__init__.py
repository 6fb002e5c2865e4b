"""Jobs: each reads the landed tables from a folder and composes operators.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with the
defaults of the current ingest, and returns a DataFrame.  Jobs that write a
table do so under the session's shared folder and return the table as read
back.
"""
