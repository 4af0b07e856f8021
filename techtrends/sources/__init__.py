"""Readers for the raw inputs and for files the jobs export."""
