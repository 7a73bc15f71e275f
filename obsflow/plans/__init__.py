"""Predefined jobs with the signature ``job(spark, data_dir) -> DataFrame``.

``data_dir`` contains one Parquet dataset per table; see ``obsflow.sources.dataset``. Jobs treat
it as read-only: those that write use a copy in the scratch directory.
"""
