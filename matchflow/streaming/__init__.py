"""Structured Streaming jobs.

The jobs never drop late data, so they set no watermarks, and their results are independent of
arrival order and micro-batch boundaries. Each accepts any streaming DataFrame with the declared
columns. The ``(spark, data_dir)`` entry points replay recorded tables through them, including a restart.
"""
