"""Column expressions: numeric text parsing, sentence years, scores and risk bands."""
