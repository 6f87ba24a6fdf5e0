"""Ready-made jobs. Each takes a SparkSession and a folder of Parquet tables and returns a DataFrame.

Jobs that publish text output write it to ``out_dir`` (by default a new folder under the session's
shared folder, see ``tessera.session``) and return the same rows as a DataFrame.
"""
