"""Operators that clean, measure and package text corpora for model training."""
