"""Jobs: compositions of operators over the activity, profile, history,
transaction and account tables. Functions taking ``(spark, data_dir)`` read the
named Parquet tables of ``data_dir`` and are the registered entry points."""
