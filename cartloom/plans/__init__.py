"""Job entry points. Each takes a SparkSession and a source, and returns its result as a DataFrame.

Jobs that publish tables also take a ``target`` directory and read their result back from it. Without a target they
perform a dry run, writing to a scratch directory that exists for the lifetime of the application.
"""
