"""Storage for published Parquet tables and for intermediate results in the cluster's shared folder."""
