"""DataFrame operators: parse, number, count, check, convert to cells, estimate."""
