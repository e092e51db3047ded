"""Readers for the raw layer and the published core and mart tables."""
