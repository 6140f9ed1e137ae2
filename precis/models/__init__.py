"""Spark ML models trained per fold: a text regressor and boosted trees."""
