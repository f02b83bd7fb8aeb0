"""Structured Streaming jobs: delta deliveries and newly landed files, processed as they
arrive, with progress in a checkpoint and every micro-batch committed atomically."""
