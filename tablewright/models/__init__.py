"""Training, selection, persistence and explanation of binary classifiers."""
