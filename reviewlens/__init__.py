"""Spark-native analytics for product reviews.

Profiles review collections (ratings, helpfulness votes, reviewer activity,
product reach), turns fetched review pages into typed reviews, builds
repeatable training sets from helpfulness votes, trains and evaluates a
TF-IDF + naive Bayes helpfulness classifier and scores reviews in batch or
with Structured Streaming.  Every step is a DataFrame function so that
Catalyst plans the whole job.
"""

__version__ = "0.3.0"
