"""Reserving and pricing metrics: loss development and earned premium."""
