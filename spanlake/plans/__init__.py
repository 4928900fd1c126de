"""Jobs: each public function takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` is a folder of source tables (``insured_versions.parquet`` and so on). Jobs that
write layers put them in a fresh folder under the session's shared checkpoint folder.
"""
