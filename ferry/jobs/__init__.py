"""Ready-made jobs over a folder of landed parquet tables.

Every job takes ``(spark, root)``, where ``root`` holds ``<table>.parquet``
files, and returns a DataFrame.  Jobs that load a destination write it under
the shared folder named by ``spark.checkpoint.dir`` and return its contents
after the run.
"""
