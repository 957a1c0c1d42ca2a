"""Cleaned tables and dashboard reports, each defined as a lazy DataFrame over its inputs."""
