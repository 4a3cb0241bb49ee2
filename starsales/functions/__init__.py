"""Column-level helpers: exact money arithmetic and calendar attributes."""
