"""Column expressions shared by the operators."""
from reelrank.functions.timeparse import day_of, is_strict_time, strict_time

__all__ = ["day_of", "is_strict_time", "strict_time"]
