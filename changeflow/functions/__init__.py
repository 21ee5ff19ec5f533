"""Column functions: payload decoding, change envelopes, temporal and type decoding."""
