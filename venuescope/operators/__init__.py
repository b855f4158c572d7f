"""Reusable distributed operators composed from DataFrame primitives."""
