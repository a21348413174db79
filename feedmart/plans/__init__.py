"""Jobs. Each public function takes ``(spark, folder, ...)`` and returns a DataFrame.

``folder`` holds the tables as ``<name>.parquet``. Jobs that change a table also have a writer that
takes the output location as an argument.
"""
