"""DataFrame operators: preparation, grids, imputation, draws, quality checks, store."""
