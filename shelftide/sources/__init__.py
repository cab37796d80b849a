"""Data sources and sinks: table directories, the store, feeds, catalog files and databases."""
