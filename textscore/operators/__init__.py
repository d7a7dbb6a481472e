"""DataFrame-to-DataFrame operators: features, models, metrics, event handling and reports."""
