"""Distributed operators that give exact results with bounded memory, even under heavy data skew."""
