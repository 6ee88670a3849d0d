"""Experiment tracking: parameters, hyperparameter searches, predictions, metrics and models."""
