"""Ratings, forecasts and player comparisons."""
