"""Models that predict thrust from the valve command and recent readings."""
