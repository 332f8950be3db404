"""Brute-force, row-by-row reference implementations of the jobs in pure Python. They share no code with the library."""
