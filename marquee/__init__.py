"""marquee: movie-rating analytics on Spark.

Reads rating logs and a movie catalogue, cleans and enriches them, draws
repeatable stratified hold-out splits, computes descriptive statistics,
histograms and smoothed trends, and fits, tunes and scores a regularised
additive-effects rating model. Every stage is a DataFrame transformation, so
Spark plans, partitions and shuffles the work.
"""

__version__ = "0.1.0"
