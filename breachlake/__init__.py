"""Security-breach registry analytics on Spark: load, validate, store and report."""
