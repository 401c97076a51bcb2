SELECT datetime, currency, rate FROM main.rates_current
UNION ALL
SELECT datetime, currency, rate FROM ${queued_ticks}
