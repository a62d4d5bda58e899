"""Column functions over raw envelopes; all are built-in Spark expressions."""
