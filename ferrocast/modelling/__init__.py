"""Fitting, testing and comparing forecast models."""
