"""Operators that prepare text corpora, vectors and dialogues for model training."""
