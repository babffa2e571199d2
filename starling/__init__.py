"""starling: review analytics on Spark.

Prepares business, reviewer and review tables, predicts star ratings with
neighbour-based collaborative filtering and matrix factorisation, retrieves
reviews for query words with topic models and word vectors, and evaluates the
results. Every operator is a function from DataFrames to DataFrames.
"""
