"""Readers and writers of the candle tables and landed pages."""
