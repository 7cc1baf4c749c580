"""Car sales pipeline: normalise a CSV export into five dimensions and an invoice table, and report on them."""
