"""Models trained with Spark on warehouse data. Each returns its predictions alongside the ground truth."""
