"""Account-level cash balances, positions, P&L and settlement."""
