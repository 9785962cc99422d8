"""Multi-output regression with dense neural networks, on DataFrames with ``features`` and ``targets`` arrays."""
