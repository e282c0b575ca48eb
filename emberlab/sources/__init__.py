"""Readers and writers for the file formats and databases used by the jobs."""
