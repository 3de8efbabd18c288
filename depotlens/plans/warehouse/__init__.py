"""Build, write and publish the six warehouse tables."""
