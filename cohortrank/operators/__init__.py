"""DataFrame operators: features, scoring, ranking, ordinal statistics and reports."""
