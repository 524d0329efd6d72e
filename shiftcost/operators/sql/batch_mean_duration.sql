SELECT date, mean_secs_all AS mean_secs FROM ${daily_mean_duration}
