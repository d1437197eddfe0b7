"""babelstream: language classification of short texts on Spark.

Parses labelled ``text,label`` lines and topic records, filters and looks up
tokens in stored word-vector models, pools them into document features,
trains a logistic-regression model one second of traffic at a time, scores
the test traffic and reports sliding-window confusion counts and accuracy,
for a single experiment or a grid of them, in batch and in Structured
Streaming.
"""

__version__ = "0.1.0"
