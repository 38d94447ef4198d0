"""Readers and writers for raw logs, tables and published files on any Hadoop file system."""
