"""Query entry points. Each public function takes ``(spark, folder)``, where ``folder`` holds
the lake's tables as ``<name>.parquet``, and returns a DataFrame.
"""
