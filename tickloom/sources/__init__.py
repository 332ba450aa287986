"""Readers for feeds and downloads, and storage for intermediate datasets shared between jobs."""
