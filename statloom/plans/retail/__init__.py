"""Analysis of quantity and price differences between countries in retail invoice lines."""
