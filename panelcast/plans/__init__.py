"""Jobs: each reads a folder of input tables and composes operators.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the input
tables as ``<name>.parquet``, and returns a DataFrame. Jobs that write tables
put them under the lakehouse root of that folder (see
:func:`panelcast.session.lake_root`).
"""
