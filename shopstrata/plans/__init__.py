"""Orchestration entry points: ingestion and the resumable end-to-end pipeline."""
