"""Named queries: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the shop's tables as parquet
(``log_messages.parquet``, ``click_log_messages.parquet``,
``logdata.parquet``, ``route_rules.parquet``).
"""
