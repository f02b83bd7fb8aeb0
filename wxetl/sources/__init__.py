"""Readers that present raw and clean data as DataFrames with declared schemas."""
