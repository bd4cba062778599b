"""Column expressions used by the operators: field text, numbers, time, exact sums and scans."""
