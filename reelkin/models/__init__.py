"""Trained models. Each is a plain table, so it can be stored, inspected and joined like any other."""
