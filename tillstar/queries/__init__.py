"""Jobs and reports exposed as `(spark, data_dir)` functions that run directly on raw exports.

`data_dir` contains the raw tables. Queries that write data also accept an `output` directory,
which defaults to a scratch directory kept for the lifetime of the application.
"""
