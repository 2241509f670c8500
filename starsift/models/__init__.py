"""Models: text vectorisers, classifiers, the encoder and the recommender."""
