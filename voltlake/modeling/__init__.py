"""Model fitting and scoring on Spark MLlib, with train-only preprocessing."""
