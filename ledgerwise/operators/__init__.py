"""DataFrame -> DataFrame operators of the daily trade-credit batch."""
