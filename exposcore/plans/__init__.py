"""Jobs: each reads the source tables from a folder and returns a DataFrame.

Every job takes ``(spark, src_dir)``; ``src_dir`` holds the input tables
as ``<name>.parquet``. Jobs that write (snapshots, logs) keep their output
under the folder named by ``spark.checkpoint.dir`` unless given one.
"""
