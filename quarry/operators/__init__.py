"""operators layer of quarry."""
