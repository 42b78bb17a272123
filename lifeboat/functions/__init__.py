"""Column expressions: title and code normalisation, binning, reproducible hashing."""
