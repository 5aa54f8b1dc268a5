"""Structured Streaming versions of the bar loads.

Landed polls arrive as files; each bar key is stored once (first arrival
wins) and closed days are rolled up to daily bars.  Both queries keep their
progress in a checkpoint folder, so a stopped query resumes where it stopped.
"""
