"""Ready-to-run jobs over a folder of input tables.

Each job takes ``(spark, tables_dir)``: it reads the tables it needs from
``<tables_dir>/<name>.parquet``, runs the operators, writes whatever the step
writes into a fresh run folder below ``spark.checkpoint.dir`` and returns the
result as a DataFrame (read back from storage where the step writes).
"""
