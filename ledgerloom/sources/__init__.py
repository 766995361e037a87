"""I/O for input tables, file archives, sinks and tables that support merges."""
