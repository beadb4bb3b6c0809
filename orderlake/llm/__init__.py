"""Preparation of text for training language models: one module per operator.

Every operator takes DataFrames with the columns it names, ignores all others and returns a
DataFrame.  Operators whose plan must not be recomputed write it below `spark.checkpoint.dir`.
"""
