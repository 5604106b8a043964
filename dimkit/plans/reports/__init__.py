"""Reports on the star schema. Sales with unparseable values are excluded unless a report states otherwise."""
