"""Brute-force Python reference implementations of every rule, used to verify the Spark code.

They share no code with the library. Rows are ``SimpleNamespace`` objects; times are epoch milliseconds.
"""
