"""Restartable streams that keep tables up to date from a landing folder."""
