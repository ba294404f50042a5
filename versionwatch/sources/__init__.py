"""Readers of the audit's input logs and of its stored state."""
