"""DataFrame transforms: each takes and returns DataFrames, so they chain with ``DataFrame.transform``."""
