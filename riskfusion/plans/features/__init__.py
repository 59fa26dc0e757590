"""Jobs that turn the labelled history into model inputs."""
