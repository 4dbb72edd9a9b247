"""Column expressions and relational building blocks that tolerate key skew."""
