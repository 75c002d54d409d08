SELECT 'intercept' AS term, intercept AS value FROM line
UNION ALL SELECT 'minutes', slope FROM line
