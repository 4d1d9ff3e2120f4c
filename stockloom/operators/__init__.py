"""Reusable DataFrame transformations for the jobs.

Operators that accept a ``scope`` include those columns in every key. For example,
``scope=["site_id"]`` processes any number of branch sites in a single query plan.
"""
