"""Ready-to-run jobs. Each takes ``(spark, root)``, where ``root`` is the
folder holding the input tables as ``<name>.parquet``, and returns the
job's result as a DataFrame. Streaming jobs run their stream over the input
to its end (``availableNow``) and return what the sink holds afterwards."""
