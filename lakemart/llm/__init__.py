"""Preparation of text corpora and vectors for model training, as Spark jobs.

Every operator takes and returns DataFrames. Work inside tasks is done on Arrow
batches; Spark partitions, shuffles and recovers it. ``queries`` applies each
operator to the tables of one folder.
"""
