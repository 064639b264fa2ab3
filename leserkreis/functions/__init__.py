"""Column rules (``codes``) and plan-time column-name helpers (``names``)."""
