"""Preparation of text corpora for training language models.

Each module holds one operator and the job that applies it to the tables of a
folder: ``run_*(spark, data_dir)`` reads ``data_dir/NAME.parquet``.  Nothing
else in the library imports this package.
"""
