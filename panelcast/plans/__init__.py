"""Pipeline orchestration: connects operators to inputs, intermediate tables and stored results."""
