"""Column expressions for dates, tickers, numbers and JSON. None of them triggers a shuffle."""
