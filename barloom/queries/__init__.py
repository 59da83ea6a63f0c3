"""Ready-made runs of the jobs and operators over one landing zone.

Each function takes a session and the landing folder and returns its result. A run that stores
tables gets a new lake in the session's shared folder. Beside each module, ``<name>_sql`` states
the same results independently in DuckDB's SQL, for a connection set to UTC.
"""
