"""Loads, repairs and audits: DataFrame in, DataFrame out."""
