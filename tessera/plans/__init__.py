"""End-to-end plans: the operators wired together over one data folder and clock."""
