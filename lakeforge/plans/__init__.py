"""Query plans: each public function takes ``(spark, data_dir)``, reads the raw
tables it needs from ``data_dir`` and returns the result DataFrame."""
