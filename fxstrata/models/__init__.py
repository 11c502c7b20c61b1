"""Exchange rate models: trends, forecasts, factors, regimes and consistency checks."""
