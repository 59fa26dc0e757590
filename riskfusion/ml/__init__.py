"""Risk classifiers and regime clustering: preprocessing, fitting, scoring and evaluation."""
