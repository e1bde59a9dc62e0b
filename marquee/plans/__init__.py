"""Jobs over a data folder: each public function takes (spark, data_dir) and
returns a DataFrame; whole jobs also write their tables."""
