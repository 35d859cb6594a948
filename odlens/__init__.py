"""Origin–destination market analytics on Spark.

Subpackages: ``sources`` (tables, archives, stages, result files), ``functions``
(column expressions and scopes), ``operators`` (DataFrame-to-DataFrame steps),
``plans`` (pipelines and the jobs over a table folder) and ``streaming``
(continuous ingest and incremental preparation).
"""
