"""Predictive models trained on the movie, indicator and university tables."""
