"""Named jobs over a folder of input tables.

Each function takes ``(spark, root)``, where ``root`` holds the input tables
as ``{root}/{name}.parquet``, and returns a DataFrame. Parameters that a job
needs (a run date, two file names, a sample size) are keyword arguments; when
left out they are chosen from the data itself, deterministically.
"""
