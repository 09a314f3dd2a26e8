"""Readers and writers of sitepulse's tables."""
