"""Models trained on historical quotes and transfers."""
