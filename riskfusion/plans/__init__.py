"""Runnable jobs. Each takes ``(spark, inputs)`` followed by optional settings, and returns its result."""
