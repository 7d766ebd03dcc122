"""Generic DataFrame operators for keyed, versioned time series, with no market-specific logic."""
