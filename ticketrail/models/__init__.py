"""Order time models, trained and scored on Spark."""
