"""Distributed model training, inference, explanation and persistence."""
