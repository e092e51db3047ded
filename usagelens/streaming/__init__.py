"""Incremental processing of the event log as it is delivered, batch by batch."""
