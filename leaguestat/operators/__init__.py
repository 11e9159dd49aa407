"""DataFrame-in, DataFrame-out operators of the league jobs."""
