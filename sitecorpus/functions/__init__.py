"""Column expressions for URLs, text, search terms, JSON and markup."""
