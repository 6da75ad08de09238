"""Jobs for passenger survival prediction."""

__all__ = []
