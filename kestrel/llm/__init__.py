"""Jobs that prepare text for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame,
and a ``*_job(spark, tables_dir)`` wrapper that reads the tables it needs.
Nothing else in the library imports this package.
"""
