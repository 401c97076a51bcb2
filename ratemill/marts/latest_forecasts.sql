SELECT * EXCLUDE (target_time) FROM ${forecasts_in_force}
