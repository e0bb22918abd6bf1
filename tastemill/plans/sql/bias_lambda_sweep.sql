SELECT * EXCLUDE (trial) FROM bias_sweeps WHERE trial = 'time'
