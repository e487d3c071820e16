"""Utilities for Spark sessions, shared storage, size estimation and small driver-side results."""
