"""Analyses of the collected tables: supply, prices, bookings, people and pictures."""
