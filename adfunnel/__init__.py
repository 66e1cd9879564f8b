"""Recall and rank display ads on Spark.

Candidate ads are generated from each user's shopping behaviour, and a CTR model ranks them per
request.
"""

__version__ = "0.1.0"
