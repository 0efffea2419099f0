"""Exact and approximate set similarity joins using Jaccard distance."""
