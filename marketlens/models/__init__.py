"""Models trained on historical market data. Each writes its artifacts to an output directory."""
