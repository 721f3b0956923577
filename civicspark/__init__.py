"""civicspark: a Spark-native lake for census, federal-transfer and sanctions records.

Raw JSON elements (census rows, monthly transfer files, sanctions registries and fetched API pages)
are cleaned into one municipality dimension and six fact tables, then rolled up into municipal, state
and registry indicators. Every job is a function of DataFrames; the ``plans`` modules also expose
``(spark, root)`` entry points that read the raw tables stored as ``<root>/<name>.parquet``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
