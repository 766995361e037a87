"""Report definitions.

A report is a function of ``(spark, input_dir)`` that composes operators over the tables in ``input_dir``
and returns a DataFrame. It publishes no output, but may materialize an intermediate table in scratch space.
"""
