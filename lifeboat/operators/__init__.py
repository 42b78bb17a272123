"""Schema-agnostic operators: profiling, imputation, encoding, splits, models, metrics."""
