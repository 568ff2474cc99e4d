"""Named jobs. Each takes a SparkSession and the folder holding the tables, and returns a DataFrame."""
