"""Models trained on the golden tables and evaluated on held-out data."""
