"""Euclidean clustering of points with coordinate columns ``x1``, ``x2``, ... No feature scaling is applied."""
