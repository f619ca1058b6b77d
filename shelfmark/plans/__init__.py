"""Table-level jobs.

Each function takes a session and the folder holding the catalogue tables
(``<folder>/<table>.parquet``), reads the tables it needs and returns the
result as a DataFrame; nothing is collected.  Parameters carry the
catalogue front end's defaults.
"""
