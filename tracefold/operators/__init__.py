"""DataFrame-in, DataFrame-out operators; the same code runs on batch and streaming DataFrames."""
