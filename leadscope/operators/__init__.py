"""Relational operators over DataFrames: latest-by-key, top-k, shares,
running sums, as-of joins, histograms, connected components and merges."""
