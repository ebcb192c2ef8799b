"""The jobs: each public function takes ``(spark, tables_dir)`` and returns the
job's result as a DataFrame (the batch form of the streaming job)."""
