"""Readers and writers: declared tables, files, topics and databases."""
