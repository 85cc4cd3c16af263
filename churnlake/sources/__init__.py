"""Readers and writers: source tables, landing CSV, split folders, catalog, archives."""
