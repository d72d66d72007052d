"""Jobs over a folder of landed tables: each takes ``(spark, tables_dir)``.

Every job reads the tables it needs from ``tables_dir`` (one Parquet file or
folder per table, named ``<table>.parquet``), composes operators from
``rowtide.operators`` and returns a DataFrame.  Jobs that stream or keep
tables write below the cluster's shared checkpoint folder.
"""
