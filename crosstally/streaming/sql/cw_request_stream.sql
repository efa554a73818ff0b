SELECT * FROM {cw_load}
