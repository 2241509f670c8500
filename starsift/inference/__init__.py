"""Operators that apply a fitted model to a table or a stream."""
