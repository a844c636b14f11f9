"""Structured Streaming jobs that read landing folders and resume from checkpoints on restart."""
