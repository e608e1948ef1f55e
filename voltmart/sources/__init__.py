"""I/O for input tables, CSV files, landing directories, scratch space and table stores."""
