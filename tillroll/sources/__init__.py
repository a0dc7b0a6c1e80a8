"""Readers and writers: table folders, CSV, JSON, JDBC and catalog tables."""
