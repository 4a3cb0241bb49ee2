"""Sales analytics on Spark: a star schema over raw sales tables and the reports built on it."""
