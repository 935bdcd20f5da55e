"""Incrementally maintained matrices, products and counts.

Every merge is idempotent and can be resumed after an interruption. The previous version stays readable until the
merge completes.
"""
