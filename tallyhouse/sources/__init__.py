"""Data I/O: input schemas, CSV files, the output warehouse and scratch storage."""
