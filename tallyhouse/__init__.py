"""PySpark jobs that load, validate, update and report on operational business data."""
