"""Decoders from raw vendor payloads to typed rows, for both batch and streaming DataFrames."""
