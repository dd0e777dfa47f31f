"""Models trained on the shop's historical data. Each takes a cut-off so it can be backtested on later data."""
