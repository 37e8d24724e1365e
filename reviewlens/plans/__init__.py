"""End-to-end jobs over a folder of review tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame; jobs that
write models, reports or stream state place them under the session's
checkpoint folder (``spark.checkpoint.dir``).
"""
