"""Deduplicate, validate and standardize raw customer, product and order exports."""
