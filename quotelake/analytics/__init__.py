"""Graph analytics, sketches and ML models over the published quotes."""
