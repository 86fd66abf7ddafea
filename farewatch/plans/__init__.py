"""End-to-end jobs.  Each takes ``(spark, folder)``: the folder holds the
input tables as ``<table>.parquet``.  Jobs that store state or publish
write under a fresh folder below ``spark.checkpoint.dir``."""
