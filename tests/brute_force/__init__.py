"""Naive reference implementations of the jobs not expressible in SQL. They share no logic with the library."""
