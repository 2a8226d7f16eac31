"""Jobs over the raw tables: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is the folder holding the raw tables as ``<name>.parquet``.
Jobs that write (tables, landing folders, streams) write under a fresh
folder of the session's shared root and return what they read back.
"""
