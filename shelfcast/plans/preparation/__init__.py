"""Loading, cleaning and regularizing the inventory log."""
