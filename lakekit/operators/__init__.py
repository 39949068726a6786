"""DataFrame-to-DataFrame building blocks: checks, statistics, sampling, model calls, regression, search."""
