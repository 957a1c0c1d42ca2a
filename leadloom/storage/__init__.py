"""Storage layer: atomically published Parquet tables and the cluster's shared scratch folder."""
