"""Models trained on warehouse data. Each is saved to a directory and loaded from it for scoring."""
