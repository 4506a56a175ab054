-- The dataset arrives as one batch, within which the freshest report of a key wins.
SELECT * FROM cleaned
