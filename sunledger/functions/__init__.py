"""Reusable column expressions for business and parsing rules, implemented with Spark built-in functions."""
