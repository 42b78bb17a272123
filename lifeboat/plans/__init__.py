"""End-to-end jobs over the passenger tables, one function per question."""
