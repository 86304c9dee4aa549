"""I/O for input directories, CSV files, scratch storage and the warehouse."""
