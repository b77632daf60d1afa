"""Data sources and sinks: the landing folder, stored tables, text dumps and scratch space."""
