"""Models trained on the event history: failures, latency, traffic and agent profiles."""
