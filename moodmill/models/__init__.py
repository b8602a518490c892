"""Training, cross-validation, inference and persistence for classifiers and topic models."""
