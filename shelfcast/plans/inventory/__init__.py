"""Stock reports and replenishment."""
