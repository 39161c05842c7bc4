"""Batch jobs.  Each public function takes ``(spark, tables_dir)`` (plus
optional parameters), reads the stored tables it needs and returns the
result DataFrame without collecting it."""
