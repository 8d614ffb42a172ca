"""Preparation of training text: labelling, mixing, de-duplication, scans and sharding."""
