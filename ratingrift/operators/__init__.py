"""DataFrame operators: preparation, profiling, models, inference and portfolios."""
