"""Evaporator defrost frequency, duration and energy cost."""
