"""Jobs: each pairs a DataFrame transform with a runner over a data folder.

Transforms take DataFrames and a run date and return a lazy DataFrame.
Runners take ``(spark, data_dir, ...)``, read the tables stored in
``data_dir`` and call the transform.  Where a job's result can be stated in
plain SQL, a constant ``*_SQL`` beside it gives that statement in DuckDB's
dialect over views named after the tables; the tests compare the two.
"""
