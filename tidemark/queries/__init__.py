"""Predefined queries with the signature ``query(spark, data_dir)`` over a directory of input tables.

Queries that write output accept ``store``, the warehouse root, which defaults to a new scratch
directory. They overwrite the regions present in their input, or those listed in ``regions``, then read
back and return the full table. All queries use the standard 10 km edge zone and hotspot
resolution 6; the jobs in ``tidemark.plans`` use each region's own settings.
"""

# Default region for lists, feeds and maps.
DEFAULT_REGION = "amber_bank"
