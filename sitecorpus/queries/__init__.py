"""Predefined queries over a folder of input tables.

Each query takes ``(spark, data_dir)``, where ``data_dir`` contains one ``<table>.parquet`` per table, and returns a
DataFrame. Queries that write output use a scratch folder and return the data read back from it.
"""
