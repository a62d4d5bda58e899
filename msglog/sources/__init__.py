"""Sources of raw envelopes: the archived log read as a stream."""
