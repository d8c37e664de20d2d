"""Structured Streaming jobs over a landing folder of price and profile files.

A run appends everything landed since the last one to a log, as one micro-batch with
a number of its own, and then takes that batch into a stored table.  The stream's
checkpoint sees to it that no file is appended twice.  What a batch adds to a table
is stored under the batch's number, or merged as a maximum, so a run
that stopped at any point is simply repeated.
"""
