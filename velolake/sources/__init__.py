"""Readers of the raw lake, re-deliveries and delivered archives."""
