"""Readers for raw tables and storage for modelled tables."""
