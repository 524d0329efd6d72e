"""Models trained on the timesheets. Predictive models use no data from after their cutoff."""
