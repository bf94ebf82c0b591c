"""DataFrame -> DataFrame operators over feeds, lake tables and topic envelopes."""
