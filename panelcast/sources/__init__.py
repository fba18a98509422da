"""Readers and writers: input tables, CSV files, stored tables and the model store."""
