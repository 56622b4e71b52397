"""Pluggable text models, each with an offline default."""
