"""Data I/O: schema-validated input tables, stored tables, scratch space and CSV."""
