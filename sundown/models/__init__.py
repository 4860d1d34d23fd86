"""Preprocessing, training, tuning, blending and persistence of duration models."""
