"""DataFrame-to-DataFrame operators: graph, profiles, encodings, metrics, blend, models."""
