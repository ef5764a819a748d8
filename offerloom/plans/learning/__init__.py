"""Supervised learning of signal weights: labelling, train/test split, conversion model training and evaluation."""
