"""Monitor the scoring service's traffic, scores and inputs."""
