"""Data I/O: table schemas, the star schema, CSV import and export, scratch storage and partitioned tables."""
