"""Models trained on event data. Predictions are returned alongside their holdout actuals."""
