"""Naive plain-Python reference implementations of every job. They share no logic with the library."""
