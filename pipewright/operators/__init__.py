"""DataFrame operators: features, text, models, metrics, mining and recommendation."""
