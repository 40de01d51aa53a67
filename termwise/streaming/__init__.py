"""Streaming jobs.

Each job reads a table as a file stream, writes its output and checkpoint to a ``warehouse``, and resumes from that
checkpoint. By default it processes the available data, stops, and returns its output. No job uses a watermark: late
rows are always included, so results do not depend on input order or batching. A ``.sql`` file next to a job defines
its expected result.
"""
