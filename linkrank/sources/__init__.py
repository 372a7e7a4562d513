"""Readers and writers: dump text, input tables, graph state, ranking text."""
