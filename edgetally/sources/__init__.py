"""Readers for the stored log and changelog tables."""
