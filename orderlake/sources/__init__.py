"""Readers for the order database, the event subscription, event files and the upload bucket."""
