"""Column expressions: blank-aware comparisons and sums, date arithmetic."""

from ledgerkit.functions import blanks, dates

__all__ = ["blanks", "dates"]
