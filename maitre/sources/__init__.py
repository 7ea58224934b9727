"""Table readers and writers: input directories, the warehouse, text files and exports."""
