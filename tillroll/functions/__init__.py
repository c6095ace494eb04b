"""Column expressions: date parsing, seasons, year-month labels, promotions."""
