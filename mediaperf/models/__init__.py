"""Fitting, tuning, saving and tracking of the regression models."""
