"""Streaming jobs that incrementally update warehouse tables as input files arrive.

Rows may arrive arbitrarily late, so there is no watermark by which a state store could evict state. State is kept in
the warehouse tables instead, and each micro-batch reads and rewrites only the partitions it affects.
"""
