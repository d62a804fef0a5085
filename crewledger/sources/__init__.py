"""Table schemas, storage layout and job output directories."""
