"""DataFrame -> DataFrame operators: cleaning, windows, summaries, as-of
lookups, scaling, ranking and profiling."""
