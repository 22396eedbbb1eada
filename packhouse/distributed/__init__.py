"""Distributed DataFrame utilities that tolerate heavy key skew."""
