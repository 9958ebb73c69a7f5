"""Data-parallel model training: each scan of the cached cases updates many models at once."""
