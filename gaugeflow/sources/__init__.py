"""Readers and writers: landed JSON files, topics and stored tables."""
