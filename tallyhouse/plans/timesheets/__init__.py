"""Timesheets: pay rate history, work logs, project closures and payroll."""
