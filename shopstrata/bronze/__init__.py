"""Ingest landing files into bronze tables, with all rows and values unchanged plus ingest metadata."""
