"""Classifiers and extraction backends, and the code that trains them."""
