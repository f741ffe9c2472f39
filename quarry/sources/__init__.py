"""sources layer of quarry."""
