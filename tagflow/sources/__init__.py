"""Readers and writers: export lines, snapshot documents, feature files, model tables."""
