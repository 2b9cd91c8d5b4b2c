"""Batch jobs that write tables: the star schema build, CSV import and export, merges and the full pipeline."""
