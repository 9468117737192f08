"""Models trained on the offer history."""
