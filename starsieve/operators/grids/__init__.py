"""Operators on temperature grids, stored as one row per cell.

A cell table has the grid key columns ``plate_id`` and ``snapshot_no``, plus ``r``, ``c`` and
``temperature``. It may contain duplicate rows. A cell whose temperature is not finite is *missing*.
A position without a row is *absent*: it never counts as a neighbour and is never created.
"""
