"""Models trained on merged orders."""
