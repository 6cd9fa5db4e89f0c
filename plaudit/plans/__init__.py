"""End-to-end jobs. Each is a function that takes (spark, data_dir) and returns a DataFrame.

`data_dir` is a directory of Parquet tables. Jobs that write data also take an `output` directory, which
defaults to a new scratch directory.
"""
