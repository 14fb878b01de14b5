"""Analyses of the integrated data: mobility, epidemiology, geography, networks and models."""
