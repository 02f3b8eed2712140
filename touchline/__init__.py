"""touchline: football results analytics on Spark.

Validates and types raw result feeds, standardises club names, derives rolling,
head-to-head and season features, trains a gradient-boosted home-win classifier
with Spark ML and scores upcoming fixtures, in batch or as streams.
"""

__version__ = "0.1.0"
