"""Column expressions for dirty text parsing, strict JSON parsing and safe arithmetic."""
