"""Source schemas, plus readers and writers for landing files and lakehouse tables."""
