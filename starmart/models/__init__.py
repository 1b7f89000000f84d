"""Models trained on warehouse data. All predictions are out-of-sample."""
