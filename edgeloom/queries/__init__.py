"""Built-in queries over a data folder, each a function of ``(spark, data_dir)``.

The folder holds the Parquet tables that ``edgeloom.sources.tables`` reads. Queries that write files
or tables use a new folder under ``spark.checkpoint.dir``; call the jobs directly to choose the
output path. Queries that can be expressed in SQL have a ``*_SQL`` constant with a DuckDB reference
implementation, written for clarity rather than scale. The tests compare the two results.
"""
