"""Incremental loads that apply new exports to existing tables without a full rebuild."""
