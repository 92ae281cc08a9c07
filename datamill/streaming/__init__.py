"""Structured Streaming jobs over the feed of post records.

The transformations are those of :mod:`datamill.operators.posts`; this package
adds the stream source, event-time watermarks, state, triggers and
exactly-once sinks (file sinks with a checkpoint folder).
"""
