"""Analyses of the forecast and its inputs."""
