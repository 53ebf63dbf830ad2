"""Machine learning models trained on the follow graph."""
