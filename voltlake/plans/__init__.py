"""End-to-end jobs: each function takes ``(spark, base_dir)`` and returns the
job's result DataFrame; ``*_job`` variants also write their tables."""
