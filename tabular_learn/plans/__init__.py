"""Jobs over the project tables. Every public job takes ``(spark, base_dir)``."""
