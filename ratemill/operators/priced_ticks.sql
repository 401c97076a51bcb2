SELECT currency, datetime, rate
FROM rates_current
WHERE datetime IS NOT NULL AND currency IS NOT NULL AND rate > 0
