"""Job definitions, one module per dataset.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also accept
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
