"""Jobs that prepare features, fit models and evaluate scores."""
