"""Machine learning models: forecasts, prices, cut risk, park effects and batter archetypes."""
