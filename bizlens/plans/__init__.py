"""End-to-end jobs, one module per business domain.

Each public job takes ``(spark, data_dir)``, reads the raw tables it needs from
``data_dir`` and returns its result as a DataFrame. Jobs that also write side
tables put them in a fresh folder under ``spark.checkpoint.dir`` or a folder
the caller passes.
"""
