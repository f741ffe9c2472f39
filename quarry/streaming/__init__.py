"""streaming layer of quarry."""
