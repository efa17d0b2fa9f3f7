"""Delivery time prediction and late delivery classification."""
