-- 100 * part / whole to two decimals, halves away from zero; null if whole is 0.
-- Taking off the remainder makes the division exact, so the result is rounded only once.
CREATE OR REPLACE TEMPORARY FUNCTION percent(part DECIMAL(32, 4), whole DECIMAL(32, 4))
RETURNS DECIMAL(28, 2)
RETURN round(try_divide(part * 100000 - try_mod(part * 100000, whole), whole) * 0.001, 2)
