"""Sentiment classifiers, and models that are fitted to the whole universe of tickers."""
