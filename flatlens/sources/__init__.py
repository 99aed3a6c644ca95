"""Readers and writers: input tables, CSV files, job outputs and model bundles."""
