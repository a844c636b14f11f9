"""Column expressions shared by all layers, implemented with built-in Spark functions only."""
