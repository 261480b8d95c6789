"""Column-level, aggregate, ordering and merge operators over DataFrames."""
