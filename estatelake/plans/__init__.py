"""Named jobs: each function takes (spark, tables_dir) and returns the job's DataFrame.

``tables_dir`` is a folder holding one ``{table}.parquet`` per input table.
"""
