"""Approximate aggregations that use mergeable, bounded-size sketches to avoid large shuffles."""
