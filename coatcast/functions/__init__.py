"""Column expressions and vectorised numerical routines for Arrow batches."""
