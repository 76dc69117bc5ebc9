"""Named reports and jobs. Each public function takes (spark, data_dir), reads
the tables it needs from ``data_dir`` (``<data_dir>/<table>.parquet``) and
returns a DataFrame. Jobs that run streams write their checkpoints and
outputs under a fresh folder inside ``spark.checkpoint.dir``."""
