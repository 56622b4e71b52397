"""Inputs that the tests build. Every name, address and damaged file here is made up for the tests."""
