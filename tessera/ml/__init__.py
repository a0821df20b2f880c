"""Feature preparation, model training and evaluation on Spark ML."""
