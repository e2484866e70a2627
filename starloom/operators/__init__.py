"""Generic DataFrame operators, independent of the sales model. Callers supply the column names."""
