"""I/O for input tables, landed files and job output tables."""
