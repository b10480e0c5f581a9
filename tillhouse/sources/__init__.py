"""I/O for the inbox, CSV files, the warehouse, reports and scratch tables."""
