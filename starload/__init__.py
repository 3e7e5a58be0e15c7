"""starload: paged REST JSON responses to an incrementally loaded star schema, on Spark.

The landed responses of a movie catalogue API (listing pages, movie details
with credits, person documents) are decoded, validated and split into a
movie, director and date dimension and a daily snapshot fact table, then
appended insert-only to a warehouse so that a load is safe to rerun.
"""

__version__ = "0.1.0"
