"""Modelling without data leakage: split by time, scale and resample on training data only, fit, tune, evaluate, select."""
