"""Operators that prepare text for training language models: quality rules and
classifiers, licence detection, language identification, de-duplication of
texts, passages and vectors, tokenising, packing and web archives.

Every operator takes and returns DataFrames.  Work on texts runs in Arrow
batches inside Spark tasks; joins, counts and groups run in Spark.
"""
