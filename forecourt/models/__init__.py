"""Statistical models of prices and sales, fitted on Spark."""
