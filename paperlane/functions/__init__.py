"""Column expressions shared by the operators (dates, money, slugs, JSON, text)."""
