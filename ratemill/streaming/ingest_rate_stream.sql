SELECT datetime, currency, rate FROM ${queued_ticks}
