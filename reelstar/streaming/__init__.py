"""Structured Streaming jobs that read from the landing zone.

Each job returns a configured writer. :mod:`reelstar.streaming.running` starts it with either an
available-now or a processing-time trigger; both resume from the same checkpoint.
"""
