SELECT date, currency, rate FROM ${fetched_rates}
