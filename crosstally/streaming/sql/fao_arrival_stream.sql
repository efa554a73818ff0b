SELECT * FROM {fao_load}
