"""Models trained on the warehouse with Spark ML."""
