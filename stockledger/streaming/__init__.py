"""Structured Streaming jobs over feed files landing in a folder.

Every job reads the landing folder with ``readStream`` under the feed's
declared schema and keeps its progress (files seen, aggregation state) in a
checkpoint folder, so a stopped job restarts where it left off.  Sinks are
written so that a replayed micro-batch changes nothing: appends are guarded
by an anti-join on the output's keys, and merged results are written as a new
folder per micro-batch that the output table is then pointed at.
"""
