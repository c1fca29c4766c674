"""The feature table, its quality checks, sentiment lexicons and data splits."""
