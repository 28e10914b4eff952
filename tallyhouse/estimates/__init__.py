"""Sketches, samples and models. Their results are advisory and never affect booked revenue."""
