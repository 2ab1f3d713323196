"""Readers and writers: input tables, JSON lines, the archive, the warehouse and the message bus."""
