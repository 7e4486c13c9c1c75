"""Schema-validated input readers, and table and file writers."""
