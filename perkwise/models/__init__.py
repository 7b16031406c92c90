"""Features, models and their evaluation. Every model is fitted in Spark on its full training set."""
