"""Table maintenance jobs: small-file compaction and data retention."""
