"""Readers and writers: passenger tables, manifest CSV lines, prediction files."""
