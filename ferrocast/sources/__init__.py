"""Schemas and readers for the raw inputs."""
