"""End-to-end jobs. Each takes a SparkSession, an input location and an optional output directory."""
