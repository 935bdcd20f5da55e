"""Distributed execution strategies: skew-aware joins, distributed sorting, tree aggregation and materialization."""
