"""Operators that prepare text corpora for training language models, and jobs that apply them."""
