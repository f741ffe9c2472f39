"""functions layer of quarry."""
