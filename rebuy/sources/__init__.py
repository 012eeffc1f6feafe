"""Readers for raw inputs and storage for tables and models."""
