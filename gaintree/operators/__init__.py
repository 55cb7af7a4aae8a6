"""DataFrame operators for data preparation, statistics, split search, scoring and evaluation."""
