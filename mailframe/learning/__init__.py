"""Machine learning models trained on mail. Model size is independent of training data volume."""
