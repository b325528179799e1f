"""Skew-resistant query patterns that stay parallel when one key has a large share of the rows.

Operators use these wherever a naive window, join or explode would process an entire customer, log
partition or load test in a single task.
"""
