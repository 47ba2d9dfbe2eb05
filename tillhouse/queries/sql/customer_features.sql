SELECT * EXCLUDE (source) FROM features_by_source WHERE source = 'history'
