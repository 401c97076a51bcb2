SELECT DISTINCT datetime, currency, rate FROM ${queued_ticks}
