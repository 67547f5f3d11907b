"""Built-in plans that run on a folder of tables. Each takes ``(spark, folder)`` and returns a DataFrame."""
