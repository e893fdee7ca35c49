"""DataFrame-to-DataFrame transformations. The caller manages the SparkSession and I/O paths."""
