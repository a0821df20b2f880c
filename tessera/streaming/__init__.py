"""Structured Streaming sources, sinks and stream operators.

Sources turn folders of arriving files, stored Kafka records, live topics and
sockets into streaming DataFrames.  Sinks write with a checkpoint so that a
restarted query resumes where it stopped, and every sink that is not a
transactional file sink writes each micro-batch under its batch id, so a
replayed batch replaces its earlier output instead of adding to it.
"""
