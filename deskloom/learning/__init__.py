"""Models fitted with Spark ML on human labels and stored predictions."""
