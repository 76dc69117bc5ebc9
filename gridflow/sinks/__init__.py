"""Writers: topic publishing (broker or recorded folder) and lake appends."""
