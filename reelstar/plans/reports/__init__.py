"""Reports on the star schema: time series, rankings, rollups and a denormalized export."""
