"""Batch jobs: each reads the input tables under a folder and composes operators."""
