"""Passenger list processing and survival prediction."""
