"""Product catalogue and sales reports. Revenue sums line totals, excluding tax and freight."""
