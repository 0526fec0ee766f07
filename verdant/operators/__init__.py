"""DataFrame building blocks: each takes DataFrames (and small parameters) and returns a
DataFrame or a small driver-side result such as a fitted model or a split cut."""
