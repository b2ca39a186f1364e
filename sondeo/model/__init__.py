"""The random-walk Dirichlet model of daily vote shares, fitted per race on Spark."""
