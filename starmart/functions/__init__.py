"""Cleaning rules as native column expressions.

Each rule takes a column or a column name. Nulls propagate unless documented otherwise.
"""
