"""Machine learning models trained on the stored events."""
