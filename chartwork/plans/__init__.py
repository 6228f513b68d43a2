"""Entry points that run each report and job on a data directory as ``function(spark, data_dir)``.

These wrap the functions of the other packages, supplying the directory's tables and default parameters.
Jobs write to a new directory under ``spark.checkpoint.dir``, never to the data directory, and return
their output. To customize paths and parameters, call the underlying function or use the CLI.
"""
