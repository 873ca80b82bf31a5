"""Readers and writers of the stored tables, page archives and rule lists."""
