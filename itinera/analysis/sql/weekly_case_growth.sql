SELECT *, 7 * ln(2) / nullif(ln(growth), 0) AS doubling_days FROM growths
