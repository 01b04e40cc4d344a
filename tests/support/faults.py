class SimulatedJobFailure(Exception):
    """Raised to simulate a job failure at a specific point."""
