"""Per-group statistics for point clouds: centre, spread, principal components, size, orientation and shape.

A points DataFrame has finite coordinate columns ``x1``, ``x2``, ... and a non-null grouping column named by
``by``. All groups are processed together using map-side partial aggregation, so no task has to hold
an entire group. Most operators read the points twice; materialize expensive inputs first.
"""
