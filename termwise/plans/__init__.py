"""Batch jobs, grouped by functional area.

Every job takes ``(spark, source)`` and returns a DataFrame. ``source`` is one or more directories of tables; see
:class:`termwise.sources.inputs.Inputs`. Jobs that write data also take a ``warehouse`` directory, which defaults to a
temporary one. A ``.sql`` file alongside a job provides its reference implementation in plain SQL.
"""
