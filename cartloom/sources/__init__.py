"""Data sources and sinks: Parquet directories, uploaded files, databases and published stores."""
