"""Readers and writers: landed tables, the post topic, the scored-post store."""
