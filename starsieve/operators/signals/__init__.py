"""Find repeating radio sources among detections.

A signal table has the columns ``ascension``, ``declination``, ``frequency`` (all finite) and ``t`` (finite or
null). Most operators also require a unique ``signal_id``.
"""
