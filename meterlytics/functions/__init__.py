"""Column expressions shared by the operators (parsing, calendar, tariff, draws)."""
