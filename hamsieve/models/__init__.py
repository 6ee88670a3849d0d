"""The three classifiers, with grid search and model persistence."""
