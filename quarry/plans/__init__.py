"""plans layer of quarry."""
