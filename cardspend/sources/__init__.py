"""Readers and writers: history tables, archived lines, the live topic,
exports and the summary store."""
