"""Cafe chain pipelines: venue, manager and sales tables from daily reports, plus ranking, menu and spatial reports."""
